"""SQL expressions that parse string cells as nulls, numbers and booleans, and infer their types."""

from __future__ import annotations

from collections.abc import Mapping

from loanlens.functions import sql

# Missing-value markers used by spreadsheet and dataframe exports.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_NUMBER_TEXT = sql.text(
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
_INTEGER_TEXT = sql.text(r"\A *[+-]?[0-9]++ *\z")

# Bit flags for the candidate types, in the order that type inference tries them.
_FITS_BIGINT = 1
_FITS_DOUBLE = 2
_FITS_BOOLEAN = 4


def is_present(cell: str) -> str:
    """Check that a cell is neither null nor one of ``MISSING_TOKENS``."""
    return (
        f"coalesce({cell} NOT IN ({', '.join(map(sql.text, MISSING_TOKENS))}), false)"
    )


def missing_to_null(cell: str) -> str:
    """Replace missing-value markers with null."""
    return f"if({is_present(cell)}, {cell}, NULL)"


def to_double(cell: str) -> str:
    """Parse a numeric string as a double, or return null. A plain cast would also accept '1d', 'inf' and hex."""
    return f"if({cell} RLIKE {_NUMBER_TEXT}, try_cast({cell} AS double), NULL)"


def to_integral(cell: str, data_type: str = "bigint") -> str:
    """Parse an integer-valued string such as '12', '12.0' or '1.2e1'; return null if invalid or out of range.

    Doubles cannot represent 64-bit ids exactly, so the value is cast through a decimal and treated as an
    integer if rounding leaves its significant digits unchanged.
    """

    def significant_digits(number: str) -> str:
        return f"btrim(regexp_replace({number}, '[eE].*|[^0-9]', ''), '0')"

    rounded = f"try_cast({cell} AS decimal(20, 0))"
    return f"""CASE
        WHEN {cell} RLIKE {_INTEGER_TEXT} THEN try_cast({cell} AS {data_type})
        WHEN {cell} NOT RLIKE {_NUMBER_TEXT} THEN NULL
        WHEN {significant_digits(cell)} = '' THEN 0
        WHEN abs(try_cast({cell} AS double)) < 1 OR abs(try_cast({cell} AS double)) > 1e19 THEN NULL
        WHEN {significant_digits(cell)} = {significant_digits(f"string({rounded})")} THEN try_cast({rounded} AS {data_type})
    END"""


def to_boolean(cell: str) -> str:
    """Parse 'true' or 'false' (case-insensitive) as a boolean, or return null."""
    return f"CASE lower({cell}) WHEN 'true' THEN true WHEN 'false' THEN false END"


def to_type(cell: str, data_type: str) -> str:
    """Cast a cell to the given SQL type, or return null if it cannot be converted."""
    if data_type == "string":
        return cell
    if data_type == "double":
        return to_double(cell)
    if data_type == "boolean":
        return to_boolean(cell)
    if data_type in ("int", "bigint"):
        return to_integral(cell, data_type)
    raise ValueError(f"Text cells cannot be read as {data_type}")


def build_cast_projections(
    cells: Mapping[str, str], types: Mapping[str, str]
) -> tuple[list[str], list[str]]:
    """Build two projections that cast named cells: one array per type, then one column per cell.

    Cast expressions are long. Applying ``transform`` to an array emits each once per type, regardless of table width.
    """
    cells_by_type: dict[str, list[str]] = {}
    column_exprs = {}
    for name, cell in cells.items():
        same_type_cells = cells_by_type.setdefault(types[name], [])
        column_exprs[name] = (
            f"get({sql.identifier(f'_{types[name]}_values')}, {len(same_type_cells)})"
        )
        same_type_cells.append(cell)
    array_exprs = {
        f"_{data_type}_values": f"transform(array({', '.join(same_type_cells)}), cell -> {to_type('cell', data_type)})"
        for data_type, same_type_cells in cells_by_type.items()
    }
    return sql.alias_expressions(array_exprs), sql.alias_expressions(column_exprs)


def compatible_types_mask(cell: str) -> str:
    """Return a bitmask of the types compatible with the cell. A missing value is only compatible with double."""
    return f"""CASE
        WHEN NOT {is_present(cell)} THEN {_FITS_DOUBLE}
        WHEN {cell} RLIKE {_INTEGER_TEXT} AND try_cast({cell} AS bigint) IS NOT NULL
            THEN {_FITS_BIGINT | _FITS_DOUBLE}
        WHEN {cell} RLIKE {_NUMBER_TEXT} THEN {_FITS_DOUBLE}
        WHEN lower({cell}) IN ('true', 'false') THEN {_FITS_BOOLEAN}
        ELSE 0
    END"""


def narrowest_type(mask: str) -> str:
    """Infer a column's type name from the ``bit_and`` of its ``compatible_types_mask``; 'string' if it has no rows."""
    return f"""CASE
        WHEN {mask} & {_FITS_BIGINT} > 0 THEN 'bigint'
        WHEN {mask} & {_FITS_DOUBLE} > 0 THEN 'double'
        WHEN {mask} & {_FITS_BOOLEAN} > 0 THEN 'boolean'
        ELSE 'string'
    END"""
