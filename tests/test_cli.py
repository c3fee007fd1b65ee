from datetime import datetime

import pytest

from tests.builders import make_transaction
from tests.compare import to_sorted_rows
from tradeloom.cli import main
from tradeloom.schemas import RESPONSE_TABLES, TRANSACTIONS
from tradeloom.sources.landing import LandingZone


def test_follow_export_and_run_end_to_end(spark, dataset, tmp_path):
    accounts_path, landing_dir, warehouse_dir, export_dir, result_dir = (
        str(tmp_path / name)
        for name in ("accounts.csv", "landing", "warehouse", "export", "result")
    )
    (tmp_path / "accounts.csv").write_text("account_ord,character_id\n1,101\n")
    dataset.poll(transactions=[make_transaction(1), make_transaction(2)])
    LandingZone(spark, landing_dir).land_tables(
        dataset.responses(), RESPONSE_TABLES.values()
    )
    LandingZone(spark, landing_dir).announce([1])

    main(
        [
            "follow",
            "--accounts",
            accounts_path,
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse_dir,
        ]
    )
    main(["export", "--warehouse", warehouse_dir, "--data", export_dir])
    main(["run", "daily_type_prices", "--data", export_dir, "--result", result_dir])
    assert to_sorted_rows(
        spark.read.parquet(result_dir).select("type_id", "trades", "turnover")
    ) == [(7, 2, 20.0)]


def test_set_option_overrides_job_parameters(spark, dataset, tmp_path):
    trade = {"type_id": 7, "date": datetime(2025, 1, 1), "unit_price": 2.0}
    dataset.rows[TRANSACTIONS] = [{**trade, "transaction_id": key} for key in range(30)]
    path_args = ["--data", dataset.write(), "--result", str(tmp_path / "result")]
    main(
        ["run", "forecast_type_prices", *path_args, "--set", "start_day", "2025-01-02"]
    )
    assert to_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        (7, 30, 2.0, None, 2.0)
    ]


def test_read_only_job_rejects_out_option():
    with pytest.raises(SystemExit, match="takes no out_dir"):
        main(["run", "trade_rollup", "--data", "anywhere", "--out", "elsewhere"])
