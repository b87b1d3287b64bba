"""Column functions: JSON repair and value conversion."""

from starloom.functions.convert import (
    flag_from_text, nullify_sentinels, parse_iso_date, text_to_date,
    truncate_double, truncate_number_text, utc_day,
)
from starloom.functions.json import (
    canonical_json, classify_json_text, decode_layers, json_quote, parse_json_or_null,
    repair_json, serialize_if_nested, strict_parse_json, to_json_text, unwrap_json, variant_kind,
)
