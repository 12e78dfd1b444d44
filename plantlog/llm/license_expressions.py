"""Parse SPDX license expressions with the shunting-yard algorithm and evaluate the terms they impose."""

import re
from typing import NamedTuple

# Ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)

# Maps lowercase SPDX identifier prefixes to their family's (label, terms). The longest matching prefix is used.
FAMILIES = {
    "0bsd": ("0bsd", "public-domain"),
    "agpl": ("agpl", "copyleft"),
    "all-rights-reserved": ("all-rights-reserved", "proprietary"),
    "apache": ("apache", "permissive"),
    "apache-2": ("apache-2", "permissive"),
    "bsd": ("bsd", "permissive"),
    "bsl-1": ("bsl-1", "permissive"),
    "busl": ("busl", "restricted"),
    "cc-by": ("cc-by", "permissive"),
    "cc-by-nc": ("cc-by-nc", "restricted"),
    "cc-by-nd": ("cc-by-nd", "restricted"),
    "cc-by-sa": ("cc-by-sa", "copyleft"),
    "cc0": ("cc0", "public-domain"),
    "cddl": ("cddl", "weak-copyleft"),
    "epl": ("epl", "weak-copyleft"),
    "eupl": ("eupl", "copyleft"),
    "gfdl": ("gfdl", "copyleft"),
    "gpl": ("gpl", "copyleft"),
    "gpl-2": ("gpl-2", "copyleft"),
    "gpl-3": ("gpl-3", "copyleft"),
    "isc": ("isc", "permissive"),
    "lgpl": ("lgpl", "weak-copyleft"),
    "mit": ("mit", "permissive"),
    "mpl": ("mpl", "weak-copyleft"),
    "sspl": ("sspl", "restricted"),
    "unlicense": ("unlicense", "public-domain"),
    "zlib": ("zlib", "permissive"),
}
# License exceptions that allow other works to link against copyleft code.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "linux-syscall-note",
    "llvm-exception",
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_ATOM_PRECEDENCE = 4
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class MalformedExpressionError(ValueError):
    """Raised when the text is not a valid license expression."""


class Grant(NamedTuple):
    """A license or compound expression, with its text, labels and least restrictive available terms."""

    text: str
    labels: frozenset[str]
    terms: str
    precedence: int = _ATOM_PRECEDENCE


def license_grant(identifier: str) -> Grant:
    """Return the grant for a single license. An unrecognized identifier is its own label and has unknown terms."""
    normalized = identifier.rstrip("+").replace(".", "-") + "-"
    family = max(
        (prefix for prefix in FAMILIES if normalized.startswith(f"{prefix}-")),
        key=len,
        default=None,
    )
    label, terms = FAMILIES.get(family, (identifier, "unknown"))
    return Grant(identifier, frozenset([label]), terms)


def combine(operator: str, left: Grant, right: Grant) -> Grant:
    """Combine two grants: `or` takes the less restrictive terms, `and` the stricter, and `with` adds an exception to one license."""
    precedence = PRECEDENCE[operator]
    text = f" {operator.upper()} ".join(
        f"({x.text})" if x.precedence < precedence else x.text for x in (left, right)
    )
    if operator != "with":
        terms = (min if operator == "or" else max)(
            left.terms, right.terms, key=TERMS.index
        )
        return Grant(text, left.labels | right.labels, terms, precedence)
    if left.precedence != _ATOM_PRECEDENCE or right.precedence != _ATOM_PRECEDENCE:
        raise MalformedExpressionError(text)
    has_linking_exception = left.terms == "copyleft" and right.text.startswith(
        LINKING_EXCEPTIONS
    )
    return Grant(
        text,
        left.labels,
        "weak-copyleft" if has_linking_exception else left.terms,
        precedence,
    )


def to_postfix(text: str, start: int = 0) -> list[str]:
    """Convert the lowercase expression at `start` to postfix. Parsing stops at the end of the line or at trailing text."""
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    while match := _TOKEN_PATTERN.match(text, start):
        token, start = match[1], match.end()
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in PRECEDENCE:
            output.append(token)
            expects_operand = False
        elif not expects_operand and token in PRECEDENCE:
            while (
                operator_stack
                and PRECEDENCE.get(operator_stack[-1], 0) >= PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise MalformedExpressionError("A licence or a closing parenthesis is missing.")
    return output + operator_stack[::-1]


def evaluate(text: str, start: int = 0) -> Grant:
    """Parse the lowercase expression at `start` and evaluate its terms."""
    stack = []
    for token in to_postfix(text, start):
        if token in PRECEDENCE:
            right = stack.pop()
            stack.append(combine(token, stack.pop(), right))
        else:
            stack.append(license_grant(token))
    return stack.pop()
