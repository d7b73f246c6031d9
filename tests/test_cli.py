"""The command line runs the jobs end to end on made-up files."""

from __future__ import annotations

import json

from snapcat import cli
from snapcat.sources.delimited import read_csv_table
from snapcat.sources.snapshots import read_version
from tests.test_jobs import dump_row, write_dump
from tests.test_streaming import record


def test_bootstrap_refresh_and_current(spark, scratch, capsys):
    write_dump(f"{scratch}/dump.csv", [dump_row("0001"), dump_row("0002", countries="Spain", countries_tags="en:spain")])
    root = f"{scratch}/catalog"
    assert cli.main(["bootstrap", "--dump", f"{scratch}/dump.csv", "--root", root, "--as-of", "1700000100"]) == 0
    with open(f"{scratch}/landing.jsonl", "w", encoding="utf-8") as f:
        f.write(record("0001", 1_700_000_200, "Noir 2") + "\n" + record("0003", 1_700_000_300) + "\n")
    assert cli.main(["refresh", "--landing", f"{scratch}/landing.jsonl", "--layout", "lines", "--root", root,
                     "--as-of", "1700000400"]) == 0
    assert cli.main(["current", "--root", root]) == 0
    assert cli.main(["preview", "--root", root, "--out", f"{scratch}/preview", "--rows", "1"]) == 0
    assert read_csv_table(spark, f"{scratch}/preview").count() == 1
    lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    assert lines[1]["inserted"] == 1 and lines[1]["updated"] == 1 and lines[2]["version"] == 1_700_000_400
    assert sorted(r.code for r in read_version(spark, root, "chocolates").collect()) == ["0001", "0003"]


def test_stage_then_apply_through_text_delta(spark, scratch, capsys):
    write_dump(f"{scratch}/dump.csv", [dump_row("0001")])
    root = f"{scratch}/catalog"
    cli.main(["bootstrap", "--dump", f"{scratch}/dump.csv", "--root", root, "--as-of", "1700000100"])
    with open(f"{scratch}/landing.jsonl", "w", encoding="utf-8") as f:
        f.write(record("0001", 1_700_000_050, "Too old") + "\n" + record("0002", 1_700_000_200, "New") + "\n")
    cli.main(["stage", "--landing", f"{scratch}/landing.jsonl", "--layout", "lines", "--root", root,
              "--delta", f"{scratch}/delta"])
    cli.main(["apply", "--delta", f"{scratch}/delta", "--root", root, "--as-of", "1700000300"])
    lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    assert lines[1] == {"watermark": 1_700_000_100}
    assert (lines[2]["inserted"], lines[2]["updated"], lines[2]["rows_after"]) == (1, 0, 2)
    assert sorted(r.code for r in read_version(spark, root, "chocolates").collect()) == ["0001", "0002"]
