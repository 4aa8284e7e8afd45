"""Brute-force Python reference implementations for logic that cannot be expressed in SQL."""

from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from billstrata.sources.schemas import TableSpec


def read_table_rows(folder: Path | str, spec: TableSpec, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(folder) / f"{spec.name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns)))


def code(text: str | None) -> str | None:
    """Trim spaces and convert to upper case, returning None for blank text."""
    return (text or "").strip(" ").upper() or None


def is_valid_identifier(text: str | None, length: int) -> bool:
    """Return whether an identifier has the expected length and is not an all-zero placeholder."""
    return text is not None and len(text) == length and text != "0" * length


def is_valid_numeric_identifier(text: str | None, length: int) -> bool:
    return is_valid_identifier(text, length) and text.isascii() and text.isdigit()


def connected_components(
    node_value_pairs: Iterable[tuple[Any, Any]],
) -> dict[Any, tuple[Any, int]]:
    """Map each node to its component's smallest node and size. Nodes that share a non-null value are connected."""
    component_by_node, first_node_by_value = {}, {}
    for node, value in node_value_pairs:
        current = component_by_node.setdefault(node, {node})
        other = (
            current
            if value is None
            else component_by_node[first_node_by_value.setdefault(value, node)]
        )
        if other is not current:
            other |= current
            component_by_node.update(dict.fromkeys(current, other))
    return {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }
