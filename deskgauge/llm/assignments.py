"""A lexer for assignments in common source code and configuration syntaxes.

Lexing restarts at each assignment, so it also handles code embedded in prose.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

_NAME_PATTERN = r"[A-Za-z_][\w.-]{0,127}"

# Each alternative captures the target name and ends where the value begins.
_TARGET_PATTERN = re.compile(
    rf"""
      \b(?:key|name)["']?[ \t]*[=:][ \t]*["']?({_NAME_PATTERN})["']?,?\s+["']?value["']?[ \t]*[=:][ \t]*
    | <({_NAME_PATTERN})>                                       # an XML element
    | (?:\#define|\bENV|\bsetenv)[ \t]+({_NAME_PATTERN})[ \t]+  # a directive
    | \(["']({_NAME_PATTERN})["'],[ \t]*                        # define("name", ...
    | \bset_?({_NAME_PATTERN})\(                                # a setter
    | (?<![\w.])({_NAME_PATTERN})["'\]]{{0,2}}[ \t]*            # name = ..., "name": ..., name: type = ...
      (?::[ \t]*(?P<type>&?[\w.\[\]]{{1,40}})[ \t]+(?==))?(?:=>|:=|=(?!=)|:(?![:/]))[ \t]*
    """,
    re.VERBOSE | re.ASCII,
)
# Every match of _TARGET_PATTERN contains a match of this prefilter.
ASSIGNMENT_PREFILTER_PATTERN = "[=:<(]|#define|ENV|setenv"

_STRING_PATTERN = re.compile(
    r"""(?:\(\s*)?[rbfuRBFU@]{0,2}
    (?: \"\"\"(.*?)\"\"\" | '''(.*?)''' | `([^`]*)`
      | "([^"\\\n]*(?:\\.[^"\\\n]*)*)" | '([^'\\\n]*(?:\\.[^'\\\n]*)*)' )""",
    re.VERBOSE | re.DOTALL,
)
_VARIABLE_PATTERN = re.compile(rf"(\$\{{?)?({_NAME_PATTERN})\}}?", re.ASCII)
_INTERPOLATION_PATTERN = re.compile(
    r"\$?\{([A-Za-z_][\w.]{0,127})\}|\$([A-Za-z_]\w{0,127})", re.ASCII
)
_UNQUOTED_VALUE_PATTERN = re.compile(r"""[^\s"'`,;&<>(){}\[\]]+""")
_CONCATENATION_PATTERN = re.compile(
    r"""\s{0,80}(?:\+|\|\||\s\.\.?)\s*|[ \t]*(?=["'])"""
)


@dataclass
class Assignment:
    """A target name, the spans of its literals, and indices of the assignments it references."""

    name: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[int] = field(default_factory=list)
    is_quoted: bool = False


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order, resolving each name to its latest preceding assignment."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, int] = {}
    pos = 0
    while target := _TARGET_PATTERN.search(text, pos):
        assignment = Assignment(next(filter(None, target.groups())))
        pos = end = target.end()
        while (end := _parse_term(text, end, assignment, symbol_table)) is not None:
            # Rescan quoted values, since they may contain nested assignments.
            pos = pos if assignment.is_quoted else end
            if not (concatenation := _CONCATENATION_PATTERN.match(text, end)):
                break
            pos, end = end, concatenation.end()
        symbol_table[assignment.name] = len(assignments)
        assignments.append(assignment)
        if target["type"]:
            # In "note: password = ...", the apparent type annotation is the actual target name.
            pos = target.start("type")
    return assignments


def _parse_term(
    text: str, pos: int, assignment: Assignment, symbol_table: Mapping[str, int]
) -> int | None:
    """Add the literal or variable reference at ``pos`` to ``assignment``.

    Returns the term's end offset, or None if nothing matches.
    """
    if string := _STRING_PATTERN.match(text, pos):
        assignment.is_quoted = True
        start, end = string.span(string.lastindex)
        for placeholder in _INTERPOLATION_PATTERN.finditer(text, start, end):
            name = placeholder[placeholder.lastindex]
            if name in symbol_table:
                assignment.sources.append(symbol_table[name])
            if (
                name in symbol_table
                or placeholder[1]
                or placeholder.span() == (start, end)
            ):
                assignment.literals.append((start, placeholder.start()))
                start = placeholder.end()
        assignment.literals.append((start, end))
        return string.end()

    variable = _VARIABLE_PATTERN.match(text, pos)
    if variable and variable[2] in symbol_table:
        assignment.sources.append(symbol_table[variable[2]])
    if variable and (variable[1] or variable[2] in symbol_table):
        return variable.end()

    if not (unquoted := _UNQUOTED_VALUE_PATTERN.match(text, pos)):
        return None
    if not text.startswith(("(", "["), unquoted.end()):
        assignment.literals.append((pos, pos + len(unquoted[0].rstrip("."))))
    return unquoted.end()
