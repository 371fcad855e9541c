"""The nightly run: what it publishes, and what readers see when it stops."""

import pytest

from tillroll import schema as S
from tillroll.plans import changes as PC
from tillroll.plans import marts as PM
from tillroll.plans import publish as PP
from tillroll.plans import tables as PT
from tillroll.sources.store import TableStore
from tests.oracle import normalize


def _rows(df):
    return normalize([tuple(r) for r in df.collect()])


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_night_equals_its_steps_run_alone(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    night = {r.table_name: r for r in PP.nightly_publish(spark, folder, str(tmp_path / "out")).collect()}
    published = PP.published_tables(spark, str(tmp_path / "out"))

    alone, loaded = (TableStore(root=str(tmp_path / name)) for name in ("alone", "loaded"))
    for name in S.SHOP_TABLES:
        alone.overwrite(TableStore(root=folder).read(spark, name), name)
    alone.overwrite(PC.merge_order_changes(spark, folder), "shop_orders")
    rejected = PT.load_valid_rows(spark, alone, loaded).groupBy("table_name").count().collect()
    for name, build in PM.REGISTERED_MARTS.items():
        loaded.overwrite(build(spark, loaded), name)

    assert sorted(night) == sorted([*S.SHOP_TABLES, *PM.REGISTERED_MARTS])
    assert {name: r.rows_rejected for name, r in night.items() if r.rows_rejected} == {r.table_name: r["count"] for r in rejected}
    for name, r in night.items():
        rows = _rows(published.read(spark, name))
        assert rows == _rows(loaded.read(spark, name)) and r.rows_written == len(rows)
    sales = published.read(spark, "order_details").toPandas().total_price.sum()
    assert night["order_details"].amount == pytest.approx(sales) and night["users"].amount is None


def test_stopped_night_leaves_the_one_before(spark, sf001, tmp_path, monkeypatch):
    target = str(tmp_path)
    assert PP.published_tables(spark, target) is None
    first = _rows(PP.nightly_publish(spark, sf001, target))
    before = PP.published_tables(spark, target)
    users = _rows(before.read(spark, "users"))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setitem(PM.REGISTERED_MARTS, "user_orders_mart", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            PP.nightly_publish(spark, sf001, target)
    assert PP.published_tables(spark, target) == before and _rows(before.read(spark, "users")) == users
    assert _rows(PP.nightly_publish(spark, sf001, target)) == first
    assert PP.published_tables(spark, target) != before
