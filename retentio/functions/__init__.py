"""Column expressions shared by the jobs (text normalisation, scores, JSON)."""

from retentio.functions.text import (
    cancel_keyword_match,
    nfc,
    norm_status,
    page_path,
)
from retentio.functions.scoring import (
    DEFAULT_HIGH,
    DEFAULT_MEDIUM,
    risk_level,
    sigmoid,
)
