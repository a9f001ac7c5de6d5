"""Regex rules for secret detection."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace


@dataclass(frozen=True)
class Rule:
    """A rule for one kind of secret, captured by ``group`` with at least ``min_length`` characters.

    Matches are leftmost and non-overlapping; a match that is too short still consumes its input.
    Character classes and case-insensitive matching are ASCII-only. With ``whole_match``, the span
    covers the full match, but ``min_length`` still applies to the capture group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and exclusive end offsets of each secret, in code points."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            start, end = match.span(self.group)
            if end - start >= self.min_length:
                yield match.span() if self.whole_match else (start, end)


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Credentials identifiable by their documented formats.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,31}-----",
    ),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("google", r"AIza[\w-]{35}"),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", group=1, min_length=4),
)

RULES = BASE_RULES + FORMAT_RULES

# Reported spans cover the whole assignment, including the name. Redaction preserves the name.
REPORT_RULES = (
    tuple(replace(rule, whole_match=True) for rule in BASE_RULES) + FORMAT_RULES
)
