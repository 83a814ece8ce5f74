import os

from tidemark.__main__ import main


def test_command_line_runs_every_job(spark, data_root, tmp_path, capsys):
    main([os.path.join(data_root, "sf0.001"), str(tmp_path / "out"), "--master", "local[2]"])
    printed = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert set(printed) == {"store_profit_report", "request_billing_report", "medal_rankings_report",
                            "platform_stream_reports", "store_doc_rejects", "request_log_rejects",
                            "platform_line_rejects"}
    assert printed["platform_stream_reports"] == "3" and printed["medal_rankings_report"] == "1"
    assert sorted(os.listdir(tmp_path / "out")) == ["medals", "platform", "requests", "stores"]
