"""Operators that prepare a text corpus for training language models. The rest of the library does not depend on them.

All operators follow these rules, in addition to those in their own docstrings:

- Texts are processed in full, without truncation. Null text is treated as an empty string.
- Ids and entire rows may be null or duplicated. Each input row is evaluated on its own content.
- An operator that adds columns overwrites input columns with the same names and passes all others through.
- Empty input produces an empty result with the usual schema.
- Results do not depend on partitioning, so a retried task produces the same rows.
"""

from pathlib import Path


def load_reference_sql(name: str) -> str:
    """Load the named DuckDB query, a brute-force reference implementation of a job."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
