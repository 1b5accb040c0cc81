"""The command line runs a backfill, a daily load and a report."""

from starmart.__main__ import main


def test_cli(spark, sf001, tmp_path, capsys):
    wh = str(tmp_path / "wh")
    assert main(["backfill", "--source", sf001, "--warehouse", wh], spark) == 0
    assert "2024-05-12" in capsys.readouterr().out
    assert main(["daily-load", "--source", sf001, "--warehouse", wh, "--day", "2024-05-12"],
                spark) == 0
    out = str(tmp_path / "rev")
    assert main(["report", "revenue_by_country_month", "--source", sf001, "--out", out],
                spark) == 0
    assert spark.read.parquet(out).count() > 0
