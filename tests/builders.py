"""Small staged snapshots made up for the tests."""

import datetime as dt
from decimal import Decimal

from vaultforge.plans.inputs import STAGED_SCHEMA

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)


def staged(spark, rows, batch_id=1):
    """Staged rows from dicts; omitted columns are NULL."""
    cols = STAGED_SCHEMA.fieldNames()
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("batch_id", batch_id)
        if isinstance(r.get("alcohol_by_volume"), (int, float, str)):
            r["alcohol_by_volume"] = Decimal(str(r["alcohol_by_volume"]))
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, STAGED_SCHEMA)


def beer(id_, brewery_id="1", **attrs):
    row = {"id": id_, "brewery_id": brewery_id, "name": f"beer {id_}", "brewer": f"brewer {brewery_id}"}
    row.update(attrs)
    return row
