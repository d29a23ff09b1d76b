"""Reference implementation for relaunched sites: classify archived runs as ok or redesigned and extract their content."""

import json
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache

from tests.helpers import read_rows
from tests.plain.extraction import BUILT_IN, current_pages, extract
from tests.plain.tree import parse

ARCHIVE = "relaunch_pages"


def normalize_text(text):
    return " ".join(text.lower().split())


def _extract_strings(value):
    if isinstance(value, dict | list):
        return [
            text
            for item in (value.values() if isinstance(value, dict) else value)
            for text in _extract_strings(item)
        ]
    return [value] if isinstance(value, str) else []


def _read(body):
    """Return a page's vocabulary (CSS classes or top-level JSON keys) and its text content."""
    if body.startswith("<"):
        tree = parse(body)
        return {
            token
            for node in tree.descendants()
            for token in node.attributes.get("class", "").split()
        }, [tree.text]
    try:
        value = json.loads(body)
    except ValueError:
        return set(), []
    return set(value if isinstance(value, dict) else ()), _extract_strings(value)


@cache
class RelaunchReference:
    """Runs keyed by `(source, as_of)`: `ok` maps successful runs to their distinct shows; `redesigned` is a set of keys."""

    def __init__(self, folder):
        self.sources = {
            row.source: row for row in read_rows(folder, "sources") if row.enabled
        }
        vocabulary = defaultdict(set)
        self.page_text = defaultdict(str)
        for page in current_pages(folder, ARCHIVE).values():
            tokens, texts = _read(page.body or "")
            vocabulary[page.feed, page.as_of] |= (
                tokens if page.role == "listing" else set()
            )
            self.page_text[page.feed, page.as_of] += "".join(
                f"{normalize_text(text)}\n" for text in texts
            )

        shows_by_run = defaultdict(set)
        failed_runs = set()
        for name, _, _, as_of, _, day, minute, _, title, failed in extract(
            folder, BUILT_IN, ARCHIVE
        ):
            if failed:
                failed_runs.add((name, as_of))
            else:
                shows_by_run[name, as_of].add((day, minute, normalize_text(title)))
        self.ok = {
            run: {show for show in shows if show[2]}
            for run, shows in shows_by_run.items()
            if run not in failed_runs
        }

        self.runs = sorted({as_of for _, as_of in vocabulary})
        self.redesigned = set()
        for name, source in self.sources.items():
            baseline_vocab = None
            for as_of in self.runs:
                current_vocab = vocabulary.get((source.feed, as_of), set())
                if (name, as_of) in self.ok:
                    baseline_vocab = current_vocab
                elif (name, as_of) not in shows_by_run and baseline_vocab is not None:
                    if current_vocab - baseline_vocab and 2 * len(
                        current_vocab & baseline_vocab
                    ) < len(current_vocab | baseline_vocab):
                        self.redesigned.add((name, as_of))

    def cross_check(self, get_shows):
        """Compare each redesigned run with the ok runs within three days of it, over the four days that both cover.

        Yields the source, whether the ok run is `earlier` or `later`, and the actual and expected shows.
        """
        for name, as_of in self.redesigned:
            source = self.sources[name]
            for other_as_of in self.runs:
                if (name, other_as_of) in self.ok and abs(
                    (other_as_of.date() - as_of.date()).days
                ) <= 3:
                    days = {
                        max(as_of, other_as_of).date() + timedelta(n) for n in range(4)
                    }
                    text = self.page_text[source.feed, as_of]
                    expected = {
                        show
                        for show in self.ok[name, other_as_of]
                        if show[0] in days and show[2] in text
                    }
                    actual = {
                        show for show in get_shows(source, as_of) if show[0] in days
                    }
                    yield source, (
                        "earlier" if other_as_of < as_of else "later"
                    ), actual, expected


class PooledMetrics:
    """Micro-averaged precision and recall for each named group."""

    def __init__(self):
        self._counts = defaultdict(Counter)

    def add(self, group, actual, expected):
        self._counts[group].update(
            found=len(actual), expected=len(expected), right=len(actual & expected)
        )

    def scores(self):
        """Return `(expected show count, precision, recall)` for each group."""
        return {
            group: (
                counts["expected"],
                counts["right"] / max(counts["found"], 1),
                counts["right"] / max(counts["expected"], 1),
            )
            for group, counts in self._counts.items()
        }
