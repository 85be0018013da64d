"""Declarative vault model: which staged columns feed which hub, link and satellite.

A model is plain data. Loaders and views read the key and payload column names
from it, so the beer-and-brewery vault below is just one configuration.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Columns every vault table carries; satellites add valid_to.
HASH_KEY = "hash_key"
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
SOURCE = "source"


def spark_type(name: str) -> T.DataType:
    """Spark type for the few SQL type names a vault declares."""
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return {
        "string": T.StringType(),
        "bigint": T.LongType(),
        "int": T.IntegerType(),
        "boolean": T.BooleanType(),
        "timestamp_ntz": T.TimestampNTZType(),
    }[name]


@dataclass(frozen=True)
class Hub:
    """Every business key ever seen, with the load that first saw it."""

    name: str
    key: str  # staged column holding the business key text
    id_column: str = "id"  # stored numeric form of the key


@dataclass(frozen=True)
class Link:
    """Every relationship ever seen between hubs; hashed over business keys in order."""

    name: str
    keys: tuple[str, ...]  # staged key columns, in hash order
    hub_columns: tuple[str, ...]  # one hub-hash column per key, same order
    hubs: tuple[str, ...] = ()  # hub holding each key, same order


@dataclass(frozen=True)
class Satellite:
    """Versions of a parent's attributes (type 2 history).

    With an empty payload and ``effectivity=True`` this is a link effectivity
    satellite: it records the periods in which a relationship existed.
    """

    name: str
    keys: tuple[str, ...]  # staged columns hashed to the parent's hash key
    payload: tuple[tuple[str, str], ...] = ()  # (column, Spark SQL type)
    effectivity: bool = False
    key_repeats: bool = True  # many staged rows may carry one key, as a brewery's beers do

    @property
    def payload_columns(self) -> list[str]:
        return [c for c, _ in self.payload]


@dataclass(frozen=True)
class VaultModel:
    hubs: tuple[Hub, ...]
    links: tuple[Link, ...]
    satellites: tuple[Satellite, ...]
    source: str

    @property
    def tables(self) -> list[str]:
        names = [h.name for h in self.hubs] + [lk.name for lk in self.links]
        return names + [s.name for s in self.satellites]

    def satellite(self, name: str) -> Satellite:
        return next(s for s in self.satellites if s.name == name)

    def hub(self, name: str) -> Hub:
        return next(h for h in self.hubs if h.name == name)

    def link(self, name: str) -> Link:
        return next(lk for lk in self.links if lk.name == name)

    def schema(self, table: str) -> T.StructType:
        """Declared Spark schema of a vault table (all columns nullable)."""
        ts = T.TimestampNTZType()
        s = T.StringType()
        for h in self.hubs:
            if h.name == table:
                return T.StructType(
                    [
                        T.StructField(HASH_KEY, s),
                        T.StructField(VALID_FROM, ts),
                        T.StructField(SOURCE, s),
                        T.StructField(h.id_column, T.LongType()),
                    ]
                )
        for lk in self.links:
            if lk.name == table:
                return T.StructType(
                    [
                        T.StructField(HASH_KEY, s),
                        T.StructField(VALID_FROM, ts),
                        T.StructField(SOURCE, s),
                    ]
                    + [T.StructField(c, s) for c in lk.hub_columns]
                )
        sat = self.satellite(table)
        return T.StructType(
            [
                T.StructField(HASH_KEY, s),
                T.StructField(VALID_FROM, ts),
                T.StructField(VALID_TO, ts),
                T.StructField(SOURCE, s),
            ]
            + [T.StructField(c, spark_type(t)) for c, t in sat.payload]
        )

    def is_satellite(self, table: str) -> bool:
        return any(s.name == table for s in self.satellites)


# Source name stamped on every row loaded from the beer feed.
BEER_SOURCE = "beer_database"

BEER_PAYLOAD = (
    ("name", "string"),
    ("alcohol_by_volume", "decimal(4,2)"),
    ("international_bitterness_units", "bigint"),
    ("description", "string"),
    ("style", "string"),
    ("category", "string"),
)
BREWERY_PAYLOAD = (
    ("brewer", "string"),
    ("address", "string"),
    ("city", "string"),
    ("state", "string"),
    ("country", "string"),
    ("coordinates", "string"),
    ("website", "string"),
)

BEER_VAULT = VaultModel(
    hubs=(Hub("hub_beer", "id"), Hub("hub_brewery", "brewery_id")),
    links=(
        Link(
            "link_brewery_beer",
            keys=("brewery_id", "id"),
            hub_columns=("brewery_hash_key", "beer_hash_key"),
            hubs=("hub_brewery", "hub_beer"),
        ),
    ),
    satellites=(
        Satellite("sat_beer", ("id",), BEER_PAYLOAD, key_repeats=False),
        Satellite("sat_brewery", ("brewery_id",), BREWERY_PAYLOAD),
        Satellite("satl_brewery_beer", ("brewery_id", "id"), (), effectivity=True),
    ),
    source=BEER_SOURCE,
)

# The six vault tables in load order.
VAULT_TABLES = tuple(BEER_VAULT.tables)
