"""Reassemble multiline records whose quoted fields contain newlines."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import chain

from molharbor.session import register_pickle_by_value

# A quoted field still open after this many additional characters is treated as unterminated.
MAX_FIELD_CHARS = 1 << 22

_INSIDE_QUOTES = '[^"]*(?:""[^"]*)*'
_WHOLE_FIELDS = f'(?:(?:"{_INSIDE_QUOTES}"(?!")[^\t]*|[^"\t][^\t]*|)\t)*'
_OPENS_FIELD = re.compile(f'{_WHOLE_FIELDS}"{_INSIDE_QUOTES}').fullmatch
_CONTINUES_FIELD = re.compile(_INSIDE_QUOTES).fullmatch
_CLOSES_FIELD = re.compile(rf'{_INSIDE_QUOTES}"(?:\t|\r?\Z)').match

register_pickle_by_value(__name__)


def join_records(line_batches: Iterable[list[str]]) -> Iterator[list[str]]:
    """Convert batches of LF-split lines into batches of records without a trailing line terminator.

    An unterminated quote truncates its record at the end of the line where it opened. The following
    lines are reparsed as new records, so one malformed record does not consume the rest.
    """
    # ``record_lines`` ends at the line where the open field began; ``lookahead`` buffers later lines.
    record_lines: list[str] = []
    lookahead: list[str] = []
    lookahead_chars = 0
    for lines in chain(line_batches, [[None]]):
        records, queue = [], deque(lines)
        while queue:
            line = queue.popleft()
            if not record_lines:
                if line and '"' in line and _OPENS_FIELD(line):
                    record_lines = [line]
                elif line is not None:
                    records.append(line)
            elif (
                line is not None
                and lookahead_chars < MAX_FIELD_CHARS
                and _CONTINUES_FIELD(line)
            ):
                lookahead.append(line)
                lookahead_chars += len(line) + 1
            else:
                closes_field = line is not None and _CLOSES_FIELD(line)
                if closes_field:
                    record_lines += [*lookahead, line]
                else:
                    queue.extendleft(reversed([*lookahead, line]))
                if not (closes_field and _OPENS_FIELD(f'"{line}')):
                    records.append("\n".join(record_lines))
                    record_lines = []
                lookahead, lookahead_chars = [], 0
        yield [record.removesuffix("\r") for record in records]
