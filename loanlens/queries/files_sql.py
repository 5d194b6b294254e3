"""DuckDB SQL for the expected result of a CSV export round trip."""

from __future__ import annotations

from loanlens.functions.cells import MISSING_TOKENS
from loanlens.queries.features_sql import CATEGORICAL_FEATURES, clean

_NULLIFY_MISSING_TOKENS = ", ".join(
    f"if({name} IN {MISSING_TOKENS}, NULL, {name}) AS {name}"
    for name in CATEGORICAL_FEATURES
)

EXPORT_APPLICATIONS_CSV = (
    f"SELECT * REPLACE ({_NULLIFY_MISSING_TOKENS}) FROM {clean('application_train')}"
)
