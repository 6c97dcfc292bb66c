"""ZIP inspection and inflation of export objects."""

import io
import zipfile

from bucket import archives_df, export, objects
from velotrack.sources import archives


def test_integrity_and_members(spark):
    objs = objects() + [("area-x/202405-tripfeed.csv.zip", export("202405", [])[:40], objects()[0][2])]
    df = archives_df(spark, objs)
    check = {r.key: r for r in archives.integrity(df).collect()}
    assert "index.html" not in check
    assert check["area-x/202405-tripfeed.csv.zip"].readable is False
    assert check["area-x/202405-tripfeed.csv.zip"].members is None
    feb = check["area-x/202402-tripfeed.csv.zip"]
    assert (feb.readable, feb.members, feb.has_member, feb.size_matches) == (True, 2, True, True)
    jc = check["area-x/JC-202402-tripfeed.csv.zip"]
    assert jc.readable and not jc.has_member
    members = {(r.key, r.member): r.kept for r in archives.members(df).collect()}
    assert members[("area-x/202402-tripfeed.csv.zip", "__MACOSX/._202402-tripfeed.csv")] is False
    assert members[("area-x/202402-tripfeed.csv.zip", "202402-tripfeed.csv")] is True
    assert not any(k == "area-x/202405-tripfeed.csv.zip" for k, _ in members)


def test_lines_keep_cr_and_skip_junk(spark):
    df = archives_df(spark, objects())
    lines = archives.expand_members(df).collect()
    apr = sorted((r.line_no, r.line) for r in lines if r.key == "area-x/202404-tripfeed.csv.zip")
    assert len(apr) == 3 and all(text.endswith("\r") for _, text in apr)
    feb = [r for r in lines if r.key == "area-x/202402-tripfeed.csv.zip"]
    assert len(feb) == 5 and not any("binary" in r.line for r in feb)
    assert not any(r.key == "area-x/JC-202402-tripfeed.csv.zip" for r in lines)


def test_lines_are_numbered_across_blocks_of_text(spark, monkeypatch):
    monkeypatch.setattr(archives, "BLOCK_BYTES", 16)
    text = b"head\r\n\n\nshort\n" + b"long " * 20 + b"\n\xe2\x82\ncut \xff\xc3\xb8\n" + b"x\n" * 40 + b"\nlast"
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as archive:
        archive.writestr("202405-tripfeed.csv", text)
    df = archives_df(spark, [("area-x/202405-tripfeed.csv.zip", packed.getvalue(), objects()[0][2])])
    lines = archives.expand_members(df)
    expected = [(n, line.decode("utf-8", "replace")) for n, line in enumerate(text.split(b"\n"), 1)]
    assert sorted((r.line_no, r.line) for r in lines.collect()) == expected
    # One task inflates the member, and its lines are then dealt out.
    assert "Repartition" in lines._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]


def test_only_files_of_the_given_keys_are_opened(spark, tmp_path):
    for key, content in (("a{1}/x[2].zip", b"short"), ("a1/x2.zip", b"longer than what may be read")):
        (tmp_path / key).parent.mkdir()
        (tmp_path / key).write_bytes(content)
    spark.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    try:
        found = archives.bucket_files(spark, str(tmp_path), ["a{1}/x[2].zip"]).select("key", "content").collect()
    finally:
        spark.conf.unset("spark.sql.sources.binaryFile.maxLength")
    assert [(r.key, bytes(r.content)) for r in found] == [("a{1}/x[2].zip", b"short")]
