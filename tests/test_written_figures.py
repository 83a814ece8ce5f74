"""The figures of a run are read from its outputs and equal those computed from the inputs."""

from tidemark.plans.jobs import key_figures, run_jobs_for_figures
from tidemark.queries.reports import RawFiles, inputs_from_files


def test_figures_are_read_from_the_outputs(spark, tmp_path):
    """Made-up files."""
    def put(name, text):
        (tmp_path / "raw" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "raw" / name).write_text(text)

    put("store_docs", '{"city": "Rome", "categories": ["a"], "sales_data": {"a": {"revenue": 5, "cogs": 2}}}\n')
    put("request_log", "r1 c1 cart/add t 0\nr1 200\n")
    put("platform_lines/one.txt", "problem u p math Easy s Passed Java 100\ncompetition k v p math Easy s Passed Java 100 5\nsolution u p s 4\n")
    for year in (2012, 2016, 2020):
        put(f"athletes_{year}.csv", "id,name,dob,height,weight,sport,event,country,coach_id,num_followers,num_articles,personal_best\n"
                                    "1,Ann,2000-01-02,1.5,,Judo,A,USA,7,1,2,\n")
    put("medals.csv", "id,sport,event,year,medal\n1,Judo,A,2012,gold\n")
    put("coaches.csv", "id,name,age,years_of_experience,sport,country,contract_id,certification_committee\n7,Cy,50,20,Judo,USA,k,\n")
    inputs = inputs_from_files(spark, RawFiles.in_folder(f"{tmp_path}/raw"))
    figures = run_jobs_for_figures(inputs, f"{tmp_path}/out")
    assert not [f for f in figures.inputFiles() if f"{tmp_path}/raw" in f]
    rows = lambda df: sorted((r.report, tuple(r.names), tuple(r.numbers)) for r in df.collect())
    assert rows(figures) == rows(key_figures(inputs))
    assert len({r.report for r in figures.collect()}) == 9
