"""Merkle trees against one built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from velotrack.llm import corpus, manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and each leaf's siblings to the left and right from the leaf up."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % fan_out
            path.append(("".join(nodes[run: i]), "".join(nodes[i + 1: run + fan_out])))
        at = [i // fan_out for i in at]
        nodes = [sha("".join(nodes[i: i + fan_out])) for i in range(0, len(nodes), fan_out)]
    return nodes[0], paths


@pytest.mark.parametrize("fan_out", [2, 3, 16])
def test_tree_equals_one_built_by_hand(spark, fan_out):
    rows = [(i, "a" if i % 3 else "é", f"text {i}", 1) for i in range(70)]
    rows += [(None, "a", "no id", 1), (7, "a", "text 7", 1), (7, "a", None, 1), (99, None, "", 1), (100, "lone", "x", 2)]
    table = spark.createDataFrame(rows, "id long, source string, text string, index int")
    found = manifest.build_manifest(table.repartition(5), ["id", "source", "text"], "source", "id", keep=("index",), fan_out=fan_out)

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r) for r in groups[s]], fan_out) for s in order}
    root, tops = tree([trees[s][0] for s in order], fan_out)
    expected = sorted(
        (leaf(row), trees[s][0], row[3], sha("".join(a + b for a, b in path + top)))
        for s, top in zip(order, tops) for row, path in zip(groups[s], trees[s][1]))
    got = found.rows.select("leaf", "subroot", "index", F.sha2(manifest.proof_text(F.col("path")), 256).alias("proof"),
                            manifest.fold(F.col("leaf"), F.col("path")).alias("root")).collect()
    assert found.root == root and {r.root for r in got} == {root}
    assert sorted(tuple(r)[:4] for r in got) == expected


def test_only_changed_texts_fail_their_proof(spark):
    # The received texts are altered for the test.
    rows = [(i, f"s{i % 2}", "en", 4, "Text", "text" if i == 3 else "Text") for i in range(20)] + [(50, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, received_text string")
    assert {r.doc_id for r in corpus.audited_manifest(docs).filter("not verified").collect()} == {3}
    assert corpus.audited_manifest(docs.limit(0)).collect() == []
