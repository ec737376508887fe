"""Match customer lists that come with headers of their own, and write the report of companies that both hold."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.operators.matching import find_duplicates, harmonize_sources
from kontor.sources.reports import write_report

log = logging.getLogger(__name__)

# The headers under which a list may hold each column; the first one that it has counts.
HEADERS = {
    "record_id": ("ID", "Kunde-Nummer"),
    "name": ("Name",),
    "name2": ("Name2",),
    "name3": ("Name3",),
    "address1": ("Address1", "Adresse1"),
    "registry_code": ("BVD Code", "BvD Code"),
    "nace_code": ("NACE Codes Primär", "NACE Code"),
}
# Without these, records match by name alone or not by code.
COMPARED = ("address1", "registry_code")
# Report columns of each record, and the matcher's names for them.
RECORD_COLUMNS = {"source": "source", "ID": "id", "BVD": "registry_code", "Name": "name", "Address1": "address1"}
SCORES = ["reason", "name_score", "address_score", "total_score"]
REPORT_COLUMNS = [f"{side}_{name}" for side in ("left", "right") for name in RECORD_COLUMNS] + SCORES


def own_headers(source: str, columns: list[str], headers: dict[str, tuple[str, ...]] = HEADERS) -> dict[str, str]:
    """Which of a list's headers stands for which column; warns when it has none for a compared column."""
    found = {}
    for column, names in headers.items():
        header = next((name for name in (*names, column) if name in columns), None)
        if header is not None:
            found[header] = column
        elif column in COMPARED:
            log.warning("no %s column found in %s (looked for %s)", column, source, ", ".join(names))
    return found


def load_party_lists(lists: dict[str, DataFrame], headers: dict[str, tuple[str, ...]] = HEADERS) -> DataFrame:
    """All lists in one layout, each row with the name of its list as ``source``.

    Columns that only one list has are kept, empty for the others, with a warning.
    """
    return harmonize_sources(lists, {name: own_headers(name, df.columns, headers) for name, df in lists.items()})


def match_party_lists(
    left: tuple[str, DataFrame],
    right: tuple[str, DataFrame],
    path: str,
    store: Callable[[DataFrame, str], DataFrame] | None = None,
    threshold: float = 0.85,
    weights: tuple[float, float] = (0.7, 0.3),
) -> DataFrame:
    """Write the companies that two named lists both hold to ``path``, best total score first; returns the report.

    Pairs match by registry code, or else by name and address. Empty text is NULL
    in the report. ``path`` must not exist yet.
    """
    parties = load_party_lists(dict([left, right]))
    found = find_duplicates(parties, left[0], right[0], threshold, weights, store=store)
    record = [
        (F.col(f"{side}_{known}") if name == "ID" else F.nullif(F.col(f"{side}_{known}"), F.lit(""))).alias(f"{side}_{name}")
        for side in ("left", "right") for name, known in RECORD_COLUMNS.items()
    ]
    write_report(found.select(*record, *SCORES), path, REPORT_COLUMNS)
    return found.sparkSession.read.parquet(path)
