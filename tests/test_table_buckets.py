"""A new table's bucket count does not exceed the cluster's parallelism."""

from hourcast.sources import tables
from tests.compare import get_current_folders


def test_table_has_one_bucket_per_core_on_cluster(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "is_local", lambda _: False)
    table = tables.Table.by_key(spark, f"{tmp_path}/table", "id bigint", "id")
    table.overwrite(spark.range(500))
    assert len(get_current_folders(table.path)) == spark.sparkContext.defaultParallelism
    assert table.read().count() == 500
