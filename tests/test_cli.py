import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.support import order
from tillhouse.cli import main
from tillhouse.jobs import get_all_jobs


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert set(get_all_jobs()) <= set(capsys.readouterr().out.split())


def test_run_accepts_job_options_and_rejects_existing_output_dir(spark, data, tmp_path):
    data.add(
        store_orders=[
            order(1, "2025-03-01"),
            order(2, "2025-03-01 03:00"),
            order(3, "2025-03-01 04:00"),
        ]
    )
    command = [
        "run",
        "store_feed_gaps",
        "--data",
        data.path,
        "--limit",
        "2h",
        "--out",
        str(tmp_path / "gaps"),
    ]
    main(command)
    assert pq.read_table(tmp_path / "gaps")["gap_seconds"].to_pylist() == [3 * 3600]
    with pytest.raises(AnalysisException, match="already exists"):
        main(command)


def test_sql_queries_source_and_catalog_tables(spark, data, root, tmp_path, capsys):
    main(["run", "dim_promotion_load", "--data", data.add_shop().path, "--root", root])
    main(["compact", root, "dim_promotion"])
    sql_file = tmp_path / "names.sql"
    sql_file.write_text(
        "SELECT concat(store_name, '/', (SELECT max(promotion_name) FROM dim_promotion)) FROM stores"
    )
    main(["sql", f"@{sql_file}", "--data", data.path, "--root", root])
    assert "Alder Quay/No Promotion" in capsys.readouterr().out
