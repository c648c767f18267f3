"""End-to-end CLI tests, from CSV ingestion to recommendations."""

import pytest

from tests.cafe import on
from tests.compare import assert_rows_equal
from tillhouse.cli import main, discover_queries
from tillhouse.sources.schemas import INPUT_SCHEMAS

CSV_CONTENTS = {
    "raw_customers": "id,name\r\nc1,Ada\r\n",
    "raw_stores": "id,name,opened_at,tax_rate\ns1,Harbour,2020-03-04T09:30:00,0.06\n",
    "raw_products": 'sku,name,type,price,description\nF1,toastie,food,1000,"cheese, tomato"\nB1,latte,beverage,450,\n',
    "raw_supplies": "id,name,cost,perishable,sku\nu1,bread,120,True,F1\n",
    "raw_orders": (
        "id,store_id,customer,ordered_at,subtotal,tax_paid,order_total\no1,s1,c1,2024-06-30T08:00:00,1450,87,1537\n"
    ),
    "raw_items": "id,order_id,sku\ni1,o1,F1\ni2,o1,B1\n",
}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("files")
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    for name, text in CSV_CONTENTS.items():
        (csv_dir / f"{name}.csv").write_text(text)
    assert (
        main(
            [
                "load-csv",
                "--warehouse",
                warehouse_dir,
                "--files",
                str(csv_dir),
                "--enable",
            ]
        )
        == 0
    )
    assert main(["refresh", "--warehouse", warehouse_dir]) == 0
    return warehouse_dir


@pytest.fixture
def result_of(spark, tmp_path_factory):
    def run_cli(*args):
        output_path = str(tmp_path_factory.mktemp("result") / "rows")
        assert main([*args, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_cli


def test_metrics_are_computed_from_loaded_files(warehouse, result_of):
    result_df = result_of(
        "metrics",
        "--warehouse",
        warehouse,
        "--metrics",
        "profit_margin",
        "--by",
        "store_id",
    )
    assert [(row.store_id, str(row.profit_margin)) for row in result_df.collect()] == [
        ("s1", "14.17")
    ]


def test_loads_and_external_jobs_are_logged(warehouse, result_of):
    result_of(
        "log-job", "export", "failure", "--warehouse", warehouse, "--seconds", "1.5"
    )
    assert main(["prune-log", "--warehouse", warehouse]) == 0
    summary_df = result_of("log", "summary", "--warehouse", warehouse).filter(
        "job_name IN ('export', 'raw_items')"
    )
    assert_rows_equal(
        summary_df.drop("avg_sec"), [("export", 1, 0), ("raw_items", 1, 1)]
    )


def test_rejected_file_returns_nonzero_exit_code(spark, tmp_path):
    # The header is intentionally invalid.
    (tmp_path / "raw_items.csv").write_text("id,order,sku\n")
    assert (
        main(
            [
                "load-csv",
                "--warehouse",
                str(tmp_path / "warehouse"),
                "--files",
                str(tmp_path),
            ]
        )
        == 1
    )


def test_trained_models_return_recommendations(warehouse, result_of, tmp_path):
    models_dir = str(tmp_path / "models")
    assert (
        main(
            [
                "train",
                "--warehouse",
                warehouse,
                "--models",
                models_dir,
                "--without",
                "ranker",
                "neural",
            ]
        )
        == 0
    )
    recommendations_df = result_of(
        "recommend", "--models", models_dir, "--viewed", "toastie"
    )
    assert_rows_equal(recommendations_df.select("rank", "item"), [(1, "latte")])
    with pytest.raises(ValueError, match="left out of training"):
        main(["recommend", "--models", models_dir, "--method", "boosted"])


def test_stream_resumes_from_checkpoint(frame, warehouse, result_of, tmp_path):
    for item, expected_pairs in ((("i1", "o7", "F1"), 1), (("i2", "o7", "B1"), 3)):
        batch_df = frame(INPUT_SCHEMAS["raw_items"], [(*item, on("2024-07-01"))])
        batch_df.write.parquet(str(tmp_path / "raw_items.parquet"), mode="append")
        counts_df = result_of(
            "stream", "co_purchases", "--warehouse", warehouse, "--feeds", str(tmp_path)
        )
        assert [row.shared_orders for row in counts_df.collect()] == [
            1
        ] * expected_pairs


def test_builtin_queries_run_by_name(clean_dir, result_of):
    assert all(query.__doc__ for query in discover_queries().values())
    assert result_of("query", "daily_revenue_summary", "--data", clean_dir).count() == 3
