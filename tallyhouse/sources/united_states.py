"""Built-in lookup tables for a United States presidential election."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.frames import to_struct_type
from tallyhouse.sources.schemas import INPUT_TABLES
from tallyhouse.sources.store import Location, open_store

# Name, postal abbreviation and electors under the 2010 apportionment. Puerto Rico has no electors.
REGIONS = (
    ("Alabama", "AL", 9),
    ("Alaska", "AK", 3),
    ("Arizona", "AZ", 11),
    ("Arkansas", "AR", 6),
    ("California", "CA", 55),
    ("Colorado", "CO", 9),
    ("Connecticut", "CT", 7),
    ("Delaware", "DE", 3),
    ("District of Columbia", "DC", 3),
    ("Florida", "FL", 29),
    ("Georgia", "GA", 16),
    ("Hawaii", "HI", 4),
    ("Idaho", "ID", 4),
    ("Illinois", "IL", 20),
    ("Indiana", "IN", 11),
    ("Iowa", "IA", 6),
    ("Kansas", "KS", 6),
    ("Kentucky", "KY", 8),
    ("Louisiana", "LA", 8),
    ("Maine", "ME", 4),
    ("Maryland", "MD", 10),
    ("Massachusetts", "MA", 11),
    ("Michigan", "MI", 16),
    ("Minnesota", "MN", 10),
    ("Mississippi", "MS", 6),
    ("Missouri", "MO", 10),
    ("Montana", "MT", 3),
    ("Nebraska", "NE", 5),
    ("Nevada", "NV", 6),
    ("New Hampshire", "NH", 4),
    ("New Jersey", "NJ", 14),
    ("New Mexico", "NM", 5),
    ("New York", "NY", 29),
    ("North Carolina", "NC", 15),
    ("North Dakota", "ND", 3),
    ("Ohio", "OH", 18),
    ("Oklahoma", "OK", 7),
    ("Oregon", "OR", 7),
    ("Pennsylvania", "PA", 20),
    ("Puerto Rico", "PR", 0),
    ("Rhode Island", "RI", 4),
    ("South Carolina", "SC", 9),
    ("South Dakota", "SD", 3),
    ("Tennessee", "TN", 11),
    ("Texas", "TX", 38),
    ("Utah", "UT", 6),
    ("Vermont", "VT", 3),
    ("Virginia", "VA", 13),
    ("Washington", "WA", 12),
    ("West Virginia", "WV", 5),
    ("Wisconsin", "WI", 10),
    ("Wyoming", "WY", 3),
)


def united_states_lookups(spark: SparkSession, output: Location) -> DataFrame:
    """Write the US ``state_electors`` and ``state_lookup`` tables and return ``state_electors``.

    Region coordinates are left null because no job uses them.
    """
    rows_by_table = {
        "state_electors": [
            (name, electors) for name, _, electors in REGIONS if electors
        ],
        "state_lookup": [(name, abbrev, None, None) for name, abbrev, _ in REGIONS],
    }
    tables = {
        table: to_struct_type(spark, rows, INPUT_TABLES[table]).coalesce(1)
        for table, rows in rows_by_table.items()
    }
    return open_store(spark, output).overwrite_all(tables)["state_electors"]
