import json

import pytest

from hirelake.catalog import all_queries
from hirelake.cli import main
from hirelake.plans.loading.crawl import EMPLOYER_PARAMETERS, VACANCY_PARAMETERS
from hirelake.sqltext import load_sql
from tests.compare import assert_same_table, run_sql


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed == {
        name: query.__doc__.splitlines()[0] for name, query in all_queries().items()
    }


def test_run_passes_parameters_and_writes_the_result(spark, sample_dir, tmp_path):
    run_args = [
        "run",
        "top_paid_per_employer",
        "--data",
        sample_dir,
        "--output",
        str(tmp_path / "out"),
    ]
    main([*run_args, "--set", "limit=2"])
    expected = run_sql(
        f"FROM ({load_sql('top_paid_per_employer')}) WHERE n <= 2", sample_dir
    )
    assert_same_table(spark.read.parquet(str(tmp_path / "out")).toArrow(), expected)
    with pytest.raises(SystemExit, match="limit"):
        main([*run_args, "--set", "size=2"])
    with pytest.raises(SystemExit, match="not a value"):
        main([*run_args, "--set", "limit=two"])


def test_list_parameters_are_plus_delimited(spark, sample_dir, capsys):
    main(
        [
            "run",
            "table_scan",
            "--data",
            sample_dir,
            "--set",
            "columns=sal_to+vac_id",
            "--rows",
            "0",
        ]
    )
    assert "|sal_to|vac_id|" in capsys.readouterr().out


def test_missing_warehouse_exits_with_clear_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no table"):
        main(["report", "average_income", "--warehouse", str(tmp_path)])


def test_startup_refresh_and_report(spark, sample_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    main(["startup", "--data", sample_dir, *warehouse_args])
    assert "report_keyword_matches" in capsys.readouterr().out
    main(["refresh", "--data", sample_dir, *warehouse_args])
    assert "avg_income" in capsys.readouterr().out
    main(["unused", "--keep", "1", *warehouse_args])
    assert "tables/vacancies/00000001-" in capsys.readouterr().out
    most_common = run_sql(
        f"SELECT mode(vac_name) FROM ({load_sql('startup_run')})", sample_dir
    )
    title = most_common[0][0].as_py()
    main(
        [
            "report",
            "keyword_matches",
            "--keywords",
            title.upper(),
            "--rows",
            "3",
            *warehouse_args,
        ]
    )
    assert capsys.readouterr().out.lower().count(title.lower()) == 3


def test_crawl_reports_and_retries_failed_pages(spark, tmp_path, capsys):
    crawl_args = [
        "crawl",
        "--api",
        tmp_path.as_uri(),
        "--landing",
        str(tmp_path / "landing"),
    ]
    main([*crawl_args, "--attempts", "1"])
    assert "|rate_pages|exhausted|" in capsys.readouterr().out
    (tmp_path / "dictionaries").write_text('{"currency": []}')
    main([*crawl_args, "--retry"])
    assert "|rate_pages|    ok|" in capsys.readouterr().out


def test_reload_crawls_and_loads_and_each_refresh_fetches_new_rates(
    spark, tmp_path, capsys
):
    def stub_response(name, **body):
        """Write a response for the fake job board API, which uses one file per URL."""
        (tmp_path / name.format(page=0)).write_text(json.dumps(body))

    salary = {"to": 100, "currency": "USD", "gross": False}
    employer = {"id": 7, "name": "Acme", "alternate_url": "https://jobs.example/7"}
    stub_response(f"employers?{EMPLOYER_PARAMETERS}&text=acme", items=[employer])
    vacancies = [{"id": 1, "name": "Cook", "salary": salary}]
    stub_response(f"vacancies?{VACANCY_PARAMETERS}&employer_id=7", items=vacancies)
    stub_response("dictionaries", currency=[{"code": "USD", "rate": 0.5}])
    common_args = [
        "--api",
        tmp_path.as_uri(),
        "--warehouse",
        str(tmp_path / "tables"),
        "--attempts",
        "1",
    ]
    landing_args = ["--landing", str(tmp_path / "landing")]
    main(["reload", "--employers", "acme", *common_args, *landing_args])
    assert "Acme" in capsys.readouterr().out

    stub_response("dictionaries", currency=[{"code": "USD", "rate": 0.02}])
    main(["refresh", *common_args, *landing_args])
    assert "5000.0" in capsys.readouterr().out
    (tmp_path / "dictionaries").write_text("out of order")
    with pytest.raises(SystemExit, match="1 of rate_pages"):
        main(["refresh", *common_args])
