"""DuckDB SQL stating what each streaming job holds once its input is drained.

Streams must end with the same content as a batch run over the whole
input, so this SQL states the batch result.
"""

from tillflow.plans.sql import expected_sql_in


def expected_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``<name>.sql`` file in this folder."""
    return expected_sql_in(__name__)
