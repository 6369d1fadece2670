"""Path templates with a ``{column}`` placeholder for each column of a document's key."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key characters that are left unescaped in a path. Every other byte is percent-encoded as %XX.
NUMBER_CHARACTERS = string.digits + "-"
CODE_CHARACTERS = NUMBER_CHARACTERS + string.ascii_letters
NAME_CHARACTERS = CODE_CHARACTERS + "_. "

_NULL_TOKEN = "None"
_INVALID_SEGMENTS = ("", ".", "..")


def check_template(
    template: str, key_cols: Sequence[str], safe_chars: str = CODE_CHARACTERS
) -> None:
    """Raise ``ValueError`` unless ``template`` maps each key to a unique path inside the output folder."""
    fields = [
        (prefix, field)
        for prefix, field in _parse_template(template)
        if field is not None
    ]
    if {field for _, field in fields} != set(key_cols):
        raise ValueError(
            f"{template!r} must have a slot for each of {list(key_cols)} and no other"
        )
    if any(
        set(prefix) <= set(f"{safe_chars}%ABCDEF{_NULL_TOKEN}")
        for prefix, _ in fields[1:]
    ):
        raise ValueError(
            f"{template!r} could give two documents one path; part its slots with '/'"
        )
    if set(_INVALID_SEGMENTS) & set(template.split("/")):
        raise ValueError(f"{template!r} must be a path inside the output folder")


def key_to_path(template: str, safe_chars: str) -> Column:
    """Render the template from a row's columns. Nulls are rendered as ``None``."""
    parts = []
    for literal, field in _parse_template(template):
        parts.append(F.lit(literal))
        if field:
            value = F.col(field).cast("string")
            escaped = _escape(value, safe_chars)
            if f"{{{field}}}" in template.split("/"):
                escaped = F.when(
                    value.isin(*_INVALID_SEGMENTS), F.concat(F.lit("%"), value)
                ).otherwise(escaped)
            parts.append(escaped)
    return F.concat(*parts)


def matches_template(template: str, path: Column) -> Column:
    """Return whether ``path`` matches the template for some key."""
    return path.rlike(_template_to_regex(template))


def path_to_key(template: str, path: Column) -> dict[str, Column]:
    """Extract the placeholder values from a path that satisfies ``matches_template``. Inverse of ``key_to_path``."""
    fields = dict.fromkeys(field for _, field in _parse_template(template) if field)
    return {
        field: _unescape(F.regexp_extract(path, _template_to_regex(template), n))
        for n, field in enumerate(fields, start=1)
    }


def _parse_template(template: str) -> list[tuple[str, str | None]]:
    return [
        (literal, field) for literal, field, _, _ in string.Formatter().parse(template)
    ]


def _template_to_regex(template: str) -> str:
    pattern, seen = "", []
    for literal, field in _parse_template(template):
        pattern += re.escape(literal)
        if field in seen:
            pattern += rf"(?:\{seen.index(field) + 1})"
        elif field:
            pattern += "([^/]*)"
            seen.append(field)
    return rf"\A{pattern}\z"


def _escape(value: Column, safe_chars: str) -> Column:
    # Percent-encode safe bytes once and all others twice, then decode one level.
    double_encoded = F.regexp_replace(F.hex(value), "..", "%25$0")
    escaped = F.url_decode(
        F.regexp_replace(
            double_encoded, f"%25({safe_chars.encode().hex('|').upper()})", "%$1"
        )
    )
    return (
        F.when(value.isNull(), _NULL_TOKEN)
        .when(value == _NULL_TOKEN, "%4E%6F%6E%65")
        .when(value.rlike(rf"\A[{re.escape(safe_chars)}]*\z"), value)
        .otherwise(escaped)
    )


def _unescape(text: Column) -> Column:
    """Reverse ``_escape``. Text that cannot be decoded is returned unchanged."""
    decoded = F.coalesce(
        F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
    )
    is_escaped_segment = text.isin(*(f"%{segment}" for segment in _INVALID_SEGMENTS))
    return F.when(is_escaped_segment, F.substr(text, F.lit(2))).when(
        text != _NULL_TOKEN, decoded
    )
