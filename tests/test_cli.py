from dataclasses import replace
from datetime import datetime

import pytest

from pledgeline import cli
from pledgeline.jobs import JOBS
from pledgeline.plans.run import Run
from tests.support import assert_same_rows, write_sources
from tests.test_promise_job import make_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_every_job(capsys):
    cli.main(["list"])
    assert [
        line.split(maxsplit=1)[0] for line in capsys.readouterr().out.splitlines()
    ] == list(JOBS)


def test_check_validates_source_schemas(awkward_sources, capsys):
    cli.main(["check", awkward_sources])
    assert "as declared" in capsys.readouterr().out


def test_run_options_are_passed_to_job(spark, awkward_sources, tmp_path):
    options = [
        "--clock",
        "2021-04-30T08:00",
        "--window-months",
        "1",
        "--store",
        "all",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["run", "line_responsibility", awkward_sources, *options])
    run = replace(Run.rolling(datetime(2021, 4, 30, 8), months=1), store=None)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        JOBS["line_responsibility"](spark, awkward_sources, run),
    )


def test_set_option_overrides_job_parameters(spark, awkward_sources, tmp_path):
    cli.main(
        [
            "run",
            "top_late_articles",
            awkward_sources,
            "--set",
            "places=2",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert {row.place for row in spark.read.parquet(f"{tmp_path}/out").collect()} == {
        1,
        2,
    }


def test_audits_selected_orders_and_queries_published_table(spark, tmp_path, capsys):
    lines = [make_line(1), make_line(2, retard_non_annule=0), make_line(3)]
    source_dir = write_sources(tmp_path / "sources", staging_lines=lines)
    target = f"{tmp_path}/target"
    ids = [
        "380-1-2021-06-07",
        "380-2-2021-06-07",
        "380-1-2021-06-07",
        *(f"o'{n}" for n in range(5000)),
    ]
    options = [
        "--target",
        target,
        "--set",
        f"order_ids={','.join(ids)}",
        "--output",
        f"{tmp_path}/out",
    ]
    cli.main(["run", "audit_order_lookup", source_dir, *options])
    audited = [row[:3] for row in spark.read.parquet(f"{tmp_path}/out").collect()]
    assert_same_rows(audited, [(ids[0], ids[0], "U1-1"), (ids[1], None, None)])
    assert JOBS["audit_order_lookup"](spark, source_dir, target, order_ids=[]).isEmpty()

    cli.main(["sql", target, "SELECT max(id_unique_commande) FROM published"])
    assert "380-3-2021-06-07" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--target", "somewhere"], "does not take --target"),
        (["--clock", "now"], "does not take run options"),
        (["--set", "colour=red"], "does not take colour"),
        (["--set", "places=many"], "places must be of type int"),
    ],
)
def test_rejects_unsupported_or_invalid_options(capsys, options, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", "top_late_articles", "anywhere", *options])
    assert complaint in capsys.readouterr().err
