"""Test the CLI workflow, from a raw dump on disk to the database."""

from pathlib import Path

import pytest

from larder.cli import main
from tests.builders import gzip_lines, make_product_line, review_line

SERVING_ROWS = [("U1", 1, -1.0), ("U2", 1, 1.0), ("U3", 2, 0.0)]


@pytest.fixture
def dump(tmp_path) -> str:
    """Write a dump holding two shards of two lines each, separated by a synthetic malformed line."""
    lines = [review_line("U1"), review_line("U2", parent_asin="P2"), "{bad"]
    path = tmp_path / "dump.jsonl.gz"
    path.write_bytes(gzip_lines(*lines, review_line("U3"), review_line("U1", rating=1)))
    return str(path)


@pytest.fixture
def metadata(tmp_path) -> str:
    path = tmp_path / "metadata.jsonl.gz"
    path.write_bytes(
        gzip_lines(make_product_line("P1", price=1), make_product_line("P2", price="3"))
    )
    return str(path)


@pytest.fixture
def ingested(spark, dump, tmp_path, folder) -> str:
    landing_dir = str(tmp_path / "landing")
    main(["split", dump, landing_dir, "--shard-size", "2"])
    main(["ingest", landing_dir, folder])
    return folder


@pytest.mark.parametrize(
    ("command", "options"),
    [
        ("transform", []),
        ("load", ["--placeholder-vectors"]),
        ("publish", ["jdbc:derby:x"]),
    ],
)
def test_rejects_nonexistent_directory(spark, folder, command, options):
    with pytest.raises(SystemExit, match="does not exist"):
        main([command, folder, *options])


def test_runs_listed_query_by_name(spark, odd_dir, folder, capsys):
    main(["queries"])
    assert "audit_product_keys: Reviewed product keys" in capsys.readouterr().out
    main(["query", "audit_product_keys", odd_dir, "--output", folder])
    assert (
        spark.read.parquet(folder).filter("parent_asin = 'p1'").first().suggested_key
        == "P1"
    )
    with pytest.raises(SystemExit, match="no query is named"):
        main(["query", "unknown", odd_dir])
