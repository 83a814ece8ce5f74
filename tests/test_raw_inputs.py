"""Raw CSV and text files as job inputs."""

import json

from tidemark.__main__ import main
from tidemark.sources.tables import read_table


def test_csv_values_survive(spark, tmp_path):
    """Made-up values, one row a kind: quotes, commas, blanks, line breaks, nothing, and empty text."""
    values = ['say "hi", she said', " a  ", "two\nlines", "a\r\nb", "\\", '"', "", None, "NaN", "null", ",", "#", "\t", "x" * 5000]
    table = spark.createDataFrame([*enumerate(values)], "id long, value string")
    table.write.csv(f"{tmp_path}/t", header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    rows = read_table(spark, f"{tmp_path}/t", "id bigint, value string").collect()
    assert {r.id: r.value for r in rows} == dict(enumerate(values))


def test_the_command_line_takes_raw_files(spark, tmp_path, capsys):
    """Made-up files as users have them."""
    def put(name, text):
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(text)

    store = {"city": "Rome", "categories": ["a"], "sales_data": {"a": {"revenue": 5, "cogs": 2}}}
    put("store_docs", f"[\n{json.dumps(store)},\n{json.dumps(store)}\n]\nbroken\n")
    put("request_log", "r1 c1 cart/add t 0\nr1 200\nr2\n")
    put("platform_lines/one.txt", "problem u p math Easy s Passed Java 100\nsolution u p s Java 4\nsolution u\nEOF\n")
    for year in (2012, 2016, 2020):
        put(f"athletes_{year}.csv", 'id,name,dob,height,weight,sport,event,country,coach_id,num_followers,num_articles,personal_best\n'
                                    '1,"Ann ""A"", B",2000-01-02,1.5,,Judo,"a\nb",USA,7,1,2,\n')
    put("medals.csv", 'id,sport,event,year,medal\n1,judo,"A\nB",2012,gold\n')
    put("coaches.csv", "id,name,age,years_of_experience,sport,country,contract_id,certification_committee\n7,Cy,50,20,Judo,USA,k,\n")
    main([f"{tmp_path}/raw", f"{tmp_path}/out", "--raw"])
    rows = dict(line.split("\t") for line in capsys.readouterr().out.splitlines() if "\t" in line)
    assert rows == {"store_profit_report": "1", "request_billing_report": "1", "medal_rankings_report": "1", "platform_stream_reports": "3",
                    "store_doc_rejects": "1", "request_log_rejects": "1", "platform_line_rejects": "1"}
    report = spark.read.text(f"{tmp_path}/out/medals/report").first()[0]
    assert json.loads(f"[{report[1:-1]}]") == [['ANN "A", B'], ["CY"]]
