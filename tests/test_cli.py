"""End-to-end CLI tests, from loading an export to syncing the warehouse and running reports."""

from __future__ import annotations

import json

from ledgerspark import cli
from ledgerspark.functions.crypto import MasterKey
from ledgerspark.queries.context import NOW
from ledgerspark.sinks.dashboard import read_documents
from ledgerspark.sources.warehouse import Warehouse
from ledgerspark.tables import REGISTRY, TENANT_REQUESTS, TOKEN_GRANTS
from tests.helpers import make_dataframe, values


def test_load_sync_and_report(spark, odd_export, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    report_dir = tmp_path / "report"

    def run_cli(command, *options):
        return cli.main(
            [command, root, "--now", "2024-03-31T12:00", *map(str, options)]
        )

    assert run_cli("load", "--export", odd_export) == 0
    assert run_cli("load", "--export", odd_export) == 1

    pages_path = f"{odd_export}/api_pages.parquet"
    assert run_cli("sync", "--pages", pages_path, "--tenant", "stranger") == 1
    assert run_cli("sync", "--pages", pages_path, "--tenant", "big") == 0
    assert "1 with mart=success" in capsys.readouterr().out
    assert values(Warehouse(spark, root).read(REGISTRY, "big"), "ultimo_sync_em") == [
        (NOW,)
    ]

    assert (
        run_cli(
            "query",
            "kpi_summary",
            "--tenant",
            "big",
            "--output",
            report_dir,
            "--format",
            "json",
        )
        == 0
    )
    lines = [
        line
        for path in report_dir.glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert [json.loads(line)["empresa_id"] for line in lines] == ["big"]

    assert run_cli("query", "installments_recent", "--tenant", "t6", "--limit", 33) == 0
    assert "33 rows in all" in capsys.readouterr().out
    assert (
        run_cli(
            "query",
            "category_ranking",
            "--tenant",
            "t6",
            "--type",
            "receita",
            "--top",
            1,
        )
        == 0
    )
    assert "1 rows in all" in capsys.readouterr().out
    assert run_cli("query", "kpi_summary", "--limit", 1) == 1

    assert run_cli("rebucket", "--buckets", 2) == 0
    assert len(Warehouse(spark, root).read(REGISTRY).inputFiles()) == 2
    assert run_cli("unused-folders") == 0
    assert f"{root}/fato_parcela/" in capsys.readouterr().out


def test_missing_secret_fails_the_job(spark, tmp_path, monkeypatch, caplog):
    monkeypatch.delenv(cli.MASTER_KEY_ENV_VAR, raising=False)
    assert cli.main(["rotate-key", str(tmp_path)]) == 1
    assert cli.MASTER_KEY_ENV_VAR in caplog.text


def test_onboarding_from_an_empty_warehouse(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, tmp_path / "warehouse")

    def run_cli(command, *options):
        assert cli.main([command, warehouse.root, *map(str, options)]) == 0

    # The keys and the token are dummy test values.
    monkeypatch.setenv(cli.MASTER_KEY_ENV_VAR, "first key")
    monkeypatch.setenv(cli.NEW_MASTER_KEY_ENV_VAR, "second key")
    request = {"request_id": 1, "requested_at": NOW, "acao": "create", "nome": "Acme"}
    make_dataframe(spark, TENANT_REQUESTS, [request]).write.parquet(
        str(tmp_path / "requests")
    )
    run_cli("registry", "create", "--requests", tmp_path / "requests")

    ((tenant,),) = values(warehouse.read(REGISTRY), "id")
    grant = {
        "grant_id": 1,
        "granted_at": NOW,
        "empresa_id": tenant,
        "refresh_token": "token",
    }
    make_dataframe(spark, TOKEN_GRANTS, [grant]).write.parquet(str(tmp_path / "grants"))
    run_cli("store-tokens", "--grants", tmp_path / "grants")
    run_cli("rotate-key")
    decrypted_token = MasterKey(spark, "second key").decrypt("refresh_token_enc")
    assert values(warehouse.read(REGISTRY).select(decrypted_token)) == [("token",)]

    run_cli("export-dashboards", "--to", tmp_path / "dashboards")
    assert values(read_documents(spark, str(tmp_path / "dashboards")), "nome") == [
        ("Acme",)
    ]
