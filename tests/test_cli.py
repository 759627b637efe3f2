"""The command-line runner lists jobs and runs one."""

from tallybus.__main__ import jobs, main


def test_list_prints_jobs(capsys):
    main(["list"])
    out = capsys.readouterr().out
    assert "top_words" in out and "nick_identity_groups" in out


def test_run_writes_output(spark, sf001, scratch):
    main(["run", "top_words", sf001, "--output", f"{scratch}/top"])
    rows = spark.read.parquet(f"{scratch}/top").collect()
    assert len(rows) == 10
