"""Load file listings into the warehouse, and transfer state tables to and from a relational database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pixledger.operators.listings import union_zone_listings
from pixledger.plans.changes import commit_state
from pixledger.schemas import LISTINGS, MALFORMED_LISTING_ROWS, Table
from pixledger.sources.database import Database
from pixledger.sources.listing_files import read_listing
from pixledger.sources.scratch import materialize, releasing_scratch
from pixledger.sources.tables import conform_to_schema
from pixledger.sources.warehouse import (
    Warehouse,
    publish_rows,
    append_rows,
    replace_table,
)

_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


@releasing_scratch()
def load_listing(target: Warehouse, folder: str, file_format: str, zone: str) -> None:
    """Load a crawler's output folder into the zone's listing table, and quarantine malformed records.

    The files are parsed once. Reloading a zone overwrites its table and its quarantined records.
    """
    records = materialize(
        read_listing(target.spark, folder, file_format, zone), "records"
    )
    malformed = records.filter("malformed").select(MALFORMED_LISTING_ROWS.columns)
    other_zones_malformed = target[MALFORMED_LISTING_ROWS].filter(col("type") != zone)
    valid_records = records.filter(~col("malformed"))
    target.commit(
        replace_table(LISTINGS[zone], valid_records),
        publish_rows(
            LISTINGS[zone],
            valid_records.join(
                target[LISTINGS[zone]], LISTINGS[zone].columns, "left_anti"
            ),
        ),
        replace_table(
            MALFORMED_LISTING_ROWS, malformed.unionByName(other_zones_malformed)
        ),
    )


def read_listings(source: Warehouse) -> DataFrame:
    """Union the three zones' listings. Raises if a table is missing, since a sync would treat its files as deleted."""
    if missing := [table.name for table in LISTINGS.values() if table not in source]:
        raise FileNotFoundError(f"{source.location} lacks the listings {missing}")
    return union_zone_listings(
        **{zone: source[table] for zone, table in LISTINGS.items()}
    )


def export_tables(
    state: Warehouse, database: Database, table_names: Mapping[Table, str]
) -> None:
    """Export tables from one warehouse version to the database under the given names, overwriting earlier exports."""
    for table, name in table_names.items():
        database.export(state[table], table, name)


@releasing_scratch()
def import_table(
    state: Warehouse,
    database: Database,
    table: Table,
    name: str,
    parts: Sequence[str] = (),
) -> None:
    """Overwrite a warehouse table with a database table, reading one partition per SQL predicate in `parts`."""
    df = database.read(state.spark, table, name, parts)
    # Materialize tables with previews: they are read twice, and the database may change between reads.
    commit_state(
        state,
        replace_table(table, materialize(df, "imported") if table.has_previews else df),
    )


def import_rows(
    state: Warehouse,
    source: DataFrame,
    table: Table,
    column_mapping: Mapping[str, str] | None = None,
) -> None:
    """Append external rows to a table, skipping existing ones. `column_mapping` maps source to target column names.

    Nothing is written unless the renamed columns match the table's exactly and their types can be cast without loss.
    """
    df = source.toDF(
        *((column_mapping or {}).get(name, name) for name in source.columns)
    )
    if sorted(df.columns) != sorted(table.columns) or not set(
        column_mapping or ()
    ) <= set(source.columns):
        raise ValueError(
            f"renaming {source.columns} by {column_mapping} does not give the columns of {table.name}"
        )
    for field in table.schema:
        actual_type = df.schema[field.name].dataType.simpleString()
        expected_type = field.dataType.simpleString()
        if actual_type not in (
            expected_type,
            "void",
            *_NARROWER_TYPES.get(expected_type, ()),
        ):
            raise ValueError(
                f"{field.name} is {actual_type}, but {table.name} declares {expected_type}"
            )
    commit_state(
        state, append_rows(table, conform_to_schema(df, table).exceptAll(state[table]))
    )
