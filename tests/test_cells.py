"""Tests for parsing pages into cells. All pages are synthetic."""

from gigboard.markup import Cells, cells
from gigboard.markup.outline import PAGE, Outline


def calendar(*acts: str) -> Outline:
    return Outline(
        "<ul>"
        + "".join(
            f'<li class="gig"><h3>{act}</h3><a href="/buy"></a></li>' for act in acts
        )
    )


def test_start_tags_are_parsed_once_across_records_and_pages(monkeypatch):
    parse_calls = []
    original_attributes = Outline.attributes
    reader = Cells()
    monkeypatch.setattr(
        Outline,
        "attributes",
        lambda page, index: parse_calls.append(index)
        or original_attributes(page, index),
    )
    for acts in (["Amber Trio"] * 50, ["Reed & Moss", "Juniper Jam"]):
        page_cells = reader.read(calendar(*acts), PAGE)
        assert [
            text for paths, _, text in page_cells if "ul/li/h3[-1]" in paths
        ] == acts
    assert len(parse_calls) == 4


def test_caching_does_not_change_cells(monkeypatch):
    monkeypatch.setattr(cells, "_MEMORY_SPAN", 200)
    pages = [
        calendar("Amber Trio"),
        Outline('<ol><li class="gig"><h3>A</h3><h3>B</h3>'),
        calendar("C", "D"),
    ] * 3
    reader = Cells()
    assert [reader.read(page, PAGE) for page in pages] == [
        Cells().read(page, PAGE) for page in pages
    ]
