"""Detect reader comments from page structure when class names do not identify them."""

import re
from collections import Counter
from collections.abc import Hashable, Iterator
from itertools import accumulate, count

_MIN_POSTS = 3
_MAX_BYLINE_CHARS = 60

# Matches comment section headings in English, German, French and Spanish, with or without a count.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments|(?:leser)?kommentare|commentaires|comentarios)(?: ?\(\d+\))?:?"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)",
    re.IGNORECASE,
)


class CommentThreadDetector:
    """Identifies comment blocks from the containers after a page's headline, which are added as they close.

    A post is a container with a short byline followed by more text. A thread is a contiguous run of posts with the
    same signature.
    """

    def __init__(self):
        self._announced: list[range] = []
        self._runs: list[list[range]] = []
        self._last_run: dict[Hashable, list[range]] = {}

    def add(
        self, signature: Hashable, blocks: range, first_text: str, is_heading: bool
    ) -> None:
        """Record a container by its ``signature``, the ``blocks`` it spans and the text of its first block."""
        if len(first_text) > _MAX_BYLINE_CHARS:
            return
        if is_heading:
            if _COMMENTS_HEADING.fullmatch(first_text):
                self._announced.append(blocks)
        elif len(blocks) > 1 and not first_text.endswith((".", "?", "!")):
            run = self._last_run.get(signature)
            if not run or run[-1].stop != blocks.start:
                run = self._last_run[signature] = []
                self._runs.append(run)
            run.append(blocks)

    def flags(self) -> Iterator[tuple[bool, bool]]:
        """Return two flags per block: whether it is under a comments heading, and whether it is in a thread."""
        posts = [post for run in self._runs if len(run) >= _MIN_POSTS for post in run]
        return zip(_iter_span_coverage(self._announced), _iter_span_coverage(posts))


def _iter_span_coverage(spans: list[range]) -> Iterator[bool]:
    """Yield whether any of ``spans`` covers each index from 0 onward. Nesting adds no extra cost."""
    deltas = Counter(span.start for span in spans)
    deltas.subtract(span.stop for span in spans)
    return (
        depth > 0 for depth in accumulate(deltas.get(index, 0) for index in count())
    )
