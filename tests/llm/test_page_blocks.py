"""Pages whose elements are left open or stand inside each other."""

import tracemalloc

from reelhouse.llm.page_text import PageBlocks, main_blocks


def text(html: str) -> str:
    return " ".join(text for _, text in main_blocks(html))


def test_a_span_inside_an_advert_does_not_end_it():
    assert text('<p>the <span class="ad"><span>Buy</span> this now</span>story <span>goes</span> on') == "the story goes on"


def test_cells_rows_and_items_without_end_tags_stand_side_by_side():
    closed = "<table><tr><td>a</td><td>b</td></tr><tr><th>c</th><td><table><tr><td>d</td></tr></table></td></tr></table>"
    left_open = "<table><tr><td>a<td>b<tr><th>c<td><table><tr><td>d</table></table>"
    assert main_blocks(closed) == main_blocks(left_open)
    assert main_blocks("<dl><dt>a</dt><dd>b</dd><dt>c</dt></dl>") == main_blocks("<dl><dt>a<dd>b<dt>c</dl>")
    assert main_blocks("<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>") == main_blocks("<ul><li>a<ul><li>b</ul><li>c</ul>")
    # A menu in an open cell ends with it.
    assert text('<table><tr><td><div class="menu">Home<td>the story</table>') == "the story"


def test_memory_stays_in_proportion_to_the_page():
    for element in ("<tr><td>cell", '<div class="box">text'):
        html = f"<table>{element * 8000}"
        tracemalloc.start()
        PageBlocks(html)
        held = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert held < 50 * len(html)
