"""Mappings between the three transaction type ids and their names in reports, audit rows and detail rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, when

from ledgerlake.functions.text import equals_ignore_case
from ledgerlake.model import TYPE_NAMES


def has_type(*type_ids: int) -> Column:
    """Check whether ``type_id`` is one of the given ids."""
    return col("type_id").isin(*type_ids)


def has_known_type() -> Column:
    """Check whether a transaction is a withdrawal, deposit or transfer."""
    return has_type(*TYPE_NAMES)


def type_name(formatter: Callable[[str], str] = str) -> Column:
    """Return the name for ``type_id``, or null if unknown. Audit rows use uppercase and detail rows lowercase."""
    return coalesce(
        *(
            when(has_type(type_id), formatter(name))
            for type_id, name in TYPE_NAMES.items()
        )
    )


def audit_type_id() -> Column:
    """Map an audit row's ``type`` to its type id, ignoring case. Return null for non-monetary events."""
    audit_type = col("type")
    exact_matches = (
        when(audit_type == name.upper(), type_id)
        for type_id, name in TYPE_NAMES.items()
    )
    ignore_case_matches = (
        when(equals_ignore_case(audit_type, name), type_id)
        for type_id, name in TYPE_NAMES.items()
    )
    return coalesce(*exact_matches, *ignore_case_matches)
