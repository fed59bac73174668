"""Test that a large batch's join keys are not broadcast. The invoice lines are synthetic."""

from tests.support import AS_OF, INVOICE_HEADER, make_deliveries_df
from tillwise import joins
from tillwise.plans.ledger import CustomerTotalsStore
from tillwise.sources.invoice_files import get_accepted_lines, scan_invoice_files


def test_upsert_and_deduplication_do_not_broadcast_large_batches(
    spark, tmp_path, monkeypatch, capsys
):
    history_csv = INVOICE_HEADER + "\nA1,1,mug,1,3/7/24 9:05,2,7"
    totals_store = CustomerTotalsStore(spark, str(tmp_path), AS_OF)
    totals_store.start_from(
        get_accepted_lines(scan_invoice_files(make_deliveries_df(spark, history_csv)))
    )
    totals_store.merge(
        make_deliveries_df(spark, history_csv + "\nA2,1,mug,1,3/8/24 9:05,2,8")
    )
    batch_df = totals_store.store.table("sales")

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    affected_df = totals_store.store.upserted("totals", "customer_id", among=batch_df)
    for df, expected_count in (
        (affected_df, 1),
        (totals_store.totals(), 2),
        (totals_store._unseen(batch_df), 0),
    ):
        assert len(df.collect()) == expected_count
        df.explain()
        assert "Broadcast" not in capsys.readouterr().out
