"""Empty and edge-case test datasets derived from the sample tables."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from prepkit.sources.catalog import (
    CITY_ZIPS,
    CUSTOMERS,
    FLOWERS,
    PROPERTIES,
    SCHEMAS,
    TRANSACTIONS,
    table_path,
)

# Synthetic strings that are easily corrupted in CSV, in SQL or when used in a name.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  padded  ",
    "None",
    "NA",
    "null",
    "0710",
    "7E10",
    '"',
    '""',
    'a "quoted", word',
    "it's",
    "back\\slash\\",
    '\\"',
    "`tick`.dot/slash",
    "#hash",
    "${env:HOME}",
    "\ttab\t",
    "\n",
    "line\nbreak",
    "carriage\rreturn\r",
    "both\r\nends\r\n",
    "caf\u00e9",
    "cafe\u0301",
    "\ufeffmark",
    "\uff5e",
    "\U0001f3e0",
    "long " * 2_000,
]


def write_table(
    table: pa.Table, data_dir: Path | str, name: str, part: int = 0
) -> None:
    """Write one Parquet part file to the directory of the named table."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_empty_tables(sample_dir: str, data_dir: Path) -> None:
    """Write every table with its schema and no rows."""
    for name in SCHEMAS:
        write_table(
            pq.read_schema(table_path(sample_dir, name)).empty_table(), data_dir, name
        )


def write_edge_case_tables(sample_dir: str, data_dir: Path) -> None:
    """Write the sample tables with hot keys, duplicates, missing values and edge-case values.

    The rows of each table are shuffled and split across three files.
    """
    rng = np.random.default_rng(7)
    tables = {name: pq.read_table(table_path(sample_dir, name)) for name in SCHEMAS}
    rows = {name: table.to_pylist() for name, table in tables.items()}

    def inject_values(name: str, column: str, fraction: float, choices: list) -> None:
        for row in rows[name]:
            if rng.random() < fraction:
                row[column] = choices[rng.integers(len(choices))]

    missing_values = [None, float("nan")]
    parcel_ids = [row["parcelid"] for row in rows[TRANSACTIONS]]
    hot_parcel_id = max(set(parcel_ids), key=parcel_ids.count)
    inject_values(PROPERTIES, "parcelid", 0.005, [hot_parcel_id])
    inject_values(PROPERTIES, "regionidzip", 0.35, [96001.0])
    inject_values(PROPERTIES, "basementsqft", 1.0, missing_values)
    inject_values(PROPERTIES, "roomcnt", 1.0, [0.0, -0.0])
    inject_values(PROPERTIES, "assessmentyear", 1.0, [0.1])
    inject_values(PROPERTIES, "propertyzoningdesc", 0.2, EDGE_CASE_TEXTS)
    for column in (
        "fips",
        "regionidzip",
        "bedroomcnt",
        "yearbuilt",
        "taxvaluedollarcnt",
    ):
        inject_values(PROPERTIES, column, 0.02, missing_values)
    for row in rows[PROPERTIES]:
        row["latitude"] = row["latitude"] and row["latitude"] + 1e11
    rows[PROPERTIES] += [{**rows[PROPERTIES][5], "id": -i} for i in range(1, 40)]

    rows[TRANSACTIONS] = list(
        {row["transaction_id"]: row for row in rows[TRANSACTIONS]}.values()
    )
    inject_values(TRANSACTIONS, "parcelid", 0.25, [hot_parcel_id] * 9 + [None])
    inject_values(TRANSACTIONS, "transactiondate", 0.03, [None])
    inject_values(TRANSACTIONS, "logerror", 0.05, [*missing_values, 0.0])
    rows[TRANSACTIONS] += rows[TRANSACTIONS][:50] + [rows[TRANSACTIONS][60]] * 100

    inject_values(CUSTOMERS, "segment", 0.2, EDGE_CASE_TEXTS[:-1])
    inject_values(CUSTOMERS, "referrer", 0.2, EDGE_CASE_TEXTS)
    inject_values(CUSTOMERS, "spend_score", 0.6, [None])
    inject_values(CUSTOMERS, "income", 0.05, missing_values)
    rows[CUSTOMERS][0].update(customer_id=2**62, age=30, income=1e9, spend_score=1)

    inject_values(FLOWERS, "sepal_width", 1.0, [3.1])
    inject_values(FLOWERS, "petal_width", 0.05, missing_values)
    inject_values(FLOWERS, "species", 0.05, [None, "", " KELMARA"])

    inject_values(CITY_ZIPS, "zip_2", 0.05, [*missing_values, 96001.0])
    rows["airconditioningtype"][-1]["airconditioningdesc"] = None
    rows["heatingorsystemtype"][-1]["heatingorsystemdesc"] = ""

    for name, table in tables.items():
        modified_table = pa.Table.from_pylist(rows[name], table.schema)
        for part, indices in enumerate(
            np.array_split(rng.permutation(len(modified_table)), 3)
        ):
            write_table(modified_table.take(indices), data_dir, name, part)
