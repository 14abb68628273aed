"""Field changes: applied to a record's first state, they give its latest one."""

import datetime as dt
import json

from ingestkit.plans.changes import field_changes, record_field_changes
from ingestkit.plans.lookups import latest_record_per_id, record_history


def fields(payload):
    try:
        value = json.loads(payload or "")
    except ValueError:
        value = None
    return value if isinstance(value, dict) else {}


def test_changes_lead_from_the_first_to_the_latest_state(spark, sf001, odd):
    for folder in (sf001, odd):
        changes, states = {}, {}
        for row in record_field_changes(spark, folder).collect():
            changes.setdefault((row.dataset, row.record_id), []).append(row)
        for row in sorted(record_history(spark, folder).collect(), key=lambda row: row.valid_from):
            states.setdefault((row.dataset, row.record_id), []).append((row.valid_from, fields(row.payload)))
        latest = {(row.dataset, row.record_id): fields(row.payload) for row in latest_record_per_id(spark, folder).collect()}
        assert changes and changes.keys() <= states.keys()
        for record, periods in states.items():
            expected = 0
            for (_, old), (at, new) in zip(periods, periods[1:]):
                here = {row.field: row for row in changes.get(record, []) if row.changed_at == at}
                differ = {name for name in old.keys() | new.keys() if (name in old, old.get(name)) != (name in new, new.get(name))}
                assert here.keys() == differ
                expected += len(differ)
            assert len(changes.get(record, [])) == expected
            state = dict(periods[0][1])
            for row in sorted(changes.get(record, []), key=lambda row: row.changed_at):
                if row.change == "removed":
                    assert json.loads(row.old_value) == state.pop(row.field)
                else:
                    assert (row.change == "changed") == (row.field in state)
                    state[row.field] = json.loads(row.new_value)
            assert state == latest[record]


def test_equal_values_in_other_spellings(spark):
    # made-up payloads of one record
    payloads = [
        '{"n": 1, "o": {"x": 1, "y": [1, 2]}, "t": "a", "d": 0, "d": 5}',
        '{"o": {"y": [1.0, 2], "x": 1e0}, "n": 1.00, "t": "\\u0061", "d": 5}',
        '{"o": {"y": [2, 1], "x": 1}, "n": true, "t": null, "d": 12345678901234567890123}',
        None,
        '{"n": NaN}',
        '{"n": "1", "\\ud800": 1}',
    ]
    rows = [("d", "1", dt.datetime(2026, 3, 1, i), payload) for i, payload in enumerate(payloads)]
    table = spark.createDataFrame(rows, "dataset string, record_id string, updated_at timestamp, payload string")
    got = {(row.changed_at.hour, row.field): tuple(row)[4:] for row in field_changes(table).collect()}
    assert got == {
        (2, "o"): ("changed", '{"y":[1.0,2],"x":1}', '{"y":[2,1],"x":1}'),
        (2, "n"): ("changed", "1.00", "true"),
        (2, "t"): ("changed", '"a"', "null"),
        (2, "d"): ("changed", "5", "12345678901234567890123"),
        (3, "o"): ("removed", '{"y":[2,1],"x":1}', None),
        (3, "n"): ("removed", "true", None),
        (3, "t"): ("removed", "null", None),
        (3, "d"): ("removed", "12345678901234567890123", None),
        (5, "n"): ("added", None, '"1"'),
        (5, "?"): ("added", None, "1"),
    }
    assert field_changes(table.limit(0)).collect() == []
