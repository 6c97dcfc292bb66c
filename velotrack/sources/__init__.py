"""Readers for the bucket, staging folder, marker folder and JDBC."""
