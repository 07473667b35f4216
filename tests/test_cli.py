import pytest

from tests import small_star
from tests.helpers import get_parquet_mtimes, day, collect_sorted_rows
from tillhouse.catalog import all_queries, all_streams
from tillhouse.cli import main


@pytest.mark.parametrize(
    ("command", "names"), [("query", all_queries()), ("stream", all_streams())]
)
def test_help_lists_all_jobs(capsys, command, names):
    with pytest.raises(SystemExit):
        main([command, "--help"])
    assert set(names) <= set(capsys.readouterr().out.split())


def test_each_stage_runs_independently(spark, tmp_path):
    exports_dir = small_star.write_csv_exports(tmp_path / "exports")
    lake_dir = tmp_path / "lake"
    main(["stage", "bronze", str(lake_dir), "--exports", exports_dir])
    main(["stage", "silver", str(lake_dir)])
    upstream_mtimes = get_parquet_mtimes(lake_dir)
    main(["stage", "gold", str(lake_dir), "--as-of", "2030-01-01"])
    assert upstream_mtimes.items() <= get_parquet_mtimes(lake_dir).items()
    assert collect_sorted_rows(
        all_queries()["gold_products"](spark, str(lake_dir)), "product_age_yrs"
    ) == [(8,), (9,), (None,)]
    with pytest.raises(ValueError, match="as-of date"):
        main(["stage", "gold", str(lake_dir)])
