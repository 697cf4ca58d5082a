"""Topics with several partitions, and the fields that events carry."""

import json
import random

import pytest

from helpers import messages
from starloom.plans.storage import Warehouse
from starloom.sources.drift import EXPECTED, event_field_types
from starloom.sources.messages import NUMBERED_SCHEMA, table_message_stream
from starloom.streaming.partitions import complete_upto, load_waiting, start_partitioned_load
from starloom.streaming.reports import start_customer_state, start_sales_ledger


def event(seq, **fields):
    """The text of a made-up sale."""
    return json.dumps({"customer_email": f"c{seq % 3}@inbox.test", "customer_age": seq, "seller_email": "s@sellers.test",
                       "sale_date": "1/2/2021", "_source_file": "f", "_event_id": f"f:{seq // 2}"} | fields)


def load_parts(spark, folder, parts, finish=True):
    """Load made-up readings (seq, partition), one micro-batch for each list."""
    wh = Warehouse(spark, f"{folder}/star")
    for part in parts:
        rows = [(seq, partition, None, event(seq), seq) for seq, partition in part]
        spark.createDataFrame(rows, NUMBERED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        start_partitioned_load(table_message_stream(spark, f"{folder}/topic", schema=NUMBERED_SCHEMA), wh).awaitTermination()
    if finish:
        load_waiting(wh)
    return wh


def content(wh):
    return {t: sorted(map(str, wh.current(t).drop("created_at").collect())) for t in ["fact_sales", "dim_customer"]}


def test_messages_in_any_order_give_the_star_of_one_partition(spark, scratch):
    numbers = list(range(1, 41))
    random.Random(4).shuffle(numbers)
    readings = [[(seq, seq % 3) for seq in numbers[at:at + 8]] for at in range(0, 40, 8)]
    readings[3].append(readings[0][0])  # read again
    one = content(load_parts(spark, f"{scratch}/one", [[(seq, 0) for seq in sorted(numbers)]]))
    # All seqs came, so nothing is left waiting
    assert content(load_parts(spark, f"{scratch}/mixed", readings, finish=False)) == one and len(one["fact_sales"]) == 21


def test_a_missing_message_holds_back_later_ones_and_is_never_lost(spark, scratch):
    wh = load_parts(spark, scratch, [[(1, 0), (2, 0), (4, 0)], [(5, 1)]], finish=False)
    assert wh.batches()[-1].max_seq == 2
    load_waiting(wh)
    assert wh.batches()[-1].max_seq == 5
    load_parts(spark, scratch, [[(4, 0), (6, 0)]], finish=False)  # 4 is read again; 6 waits for 3
    with pytest.raises(Exception, match="seq 3 comes after"):
        load_parts(spark, scratch, [[(3, 1)]], finish=False)


@pytest.mark.parametrize("start", [start_sales_ledger, start_customer_state])
def test_reports_refuse_older_messages_in_a_later_batch(spark, scratch, start):
    wh = Warehouse(spark, f"{scratch}/report")

    def read(seqs):
        rows = [(seq, 0, None, event(seq), seq) for seq in seqs]
        spark.createDataFrame(rows, NUMBERED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        start(table_message_stream(spark, f"{scratch}/topic", schema=NUMBERED_SCHEMA), wh).awaitTermination()

    read([2, 3])
    read([4])
    assert wh.batches()[-1].max_seq == 4
    with pytest.raises(Exception, match="begins at seq 1, but seq 4"):
        read([1, 5])


@pytest.mark.parametrize("seqs, end", [([], 7), ([9, 10], 7), ([8, 9, 11], 9), (range(8, 16), 15), ([*range(8, 13), *range(14, 40)], 12),
                                       (range(8, 19), 18)])
def test_end_of_complete_seqs(spark, seqs, end):
    assert complete_upto(spark.createDataFrame([(s,) for s in seqs], "seq long"), 7, stretch=4) == end


def test_field_types_count_new_missing_retyped_and_repeated_members(spark):
    whole = {name: "x" for name in EXPECTED}
    values = [json.dumps(whole | {"id": 1}), json.dumps(whole | {"id": 1.5, "Id ": [{"id": None}]}), "{}", "[]", "{bad", None,
              '{"new": {"a": 1}, "new": 2, "new": 3, "flag": true, "id": null}']
    found = event_field_types(messages(spark, [(at, 0, None, value) for at, value in enumerate(values)])).collect()
    got = {(r.field, r.json_type): (r.expected, r.messages, r.first_offset, r.last_offset) for r in found}
    assert {k: v for k, v in got.items() if k[0] not in EXPECTED or k[0] == "id"} == {
        ("id", "number"): (True, 2, 0, 1), ("id", "absent"): (True, 1, 2, 2), ("id", "null"): (True, 1, 6, 6),
        ("Id ", "array"): (False, 1, 1, 1), ("new", "object"): (False, 1, 6, 6), ("new", "number"): (False, 1, 6, 6),
        ("flag", "boolean"): (False, 1, 6, 6)}
    assert got["customer_email", "absent"] == (True, 2, 2, 6)
