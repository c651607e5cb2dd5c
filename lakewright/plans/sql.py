"""DuckDB SQL fragments shared by the domain-specific `sql` modules."""

# Parses `line_text` into a list of unquoted CSV fields; null if the quoting is malformed.
CSV_FIELDS = """
    CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) END"""


def json_object(expr: str) -> str:
    """Return SQL that evaluates to `expr` if it is a JSON object, and to null otherwise."""
    return f"CASE WHEN try(json_type({expr})) = 'OBJECT' THEN {expr} END"
