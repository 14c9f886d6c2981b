"""Column expressions: every function takes and returns a ``Column`` and runs inside codegen."""

from starling.functions.text import (
    ascii_fold, normalize_city, normalize_state, normalize_token, normalize_zip, nullify_tokens,
    pad_zip, scrub_text, strip, strip_emoji,
)
from starling.functions.parse import (
    cast_numeric, parse_decimal, parse_double, parse_int, parse_timestamp,
)
from starling.functions.calendar import (
    calendar_attributes, date_key, date_time_keys, milestone_lags, period_of_day, time_attributes,
    time_key, week_mode1,
)
from starling.functions.keys import surrogate_key
