import pytest

from porchlight.llm.page_tree import parse_html, slots
from tests.llm.test_html_extraction import extract_without_wrapper


@pytest.mark.parametrize("opening", ["<font>", "<b>", "<div>"])
def test_boilerplate_is_detected_at_any_depth(opening):
    # Synthetic page with many unclosed tags.
    boilerplate = "<nav>menu</nav><div class=ad>buy</div><div id=comments><p>first</p></div><span hidden>x</span>"
    assert (
        extract_without_wrapper(
            f"<article><h1>Head</h1>{opening * 300}<p>one</p>{boilerplate}<p>two</p></article>"
        )
        == "Head\none\ntwo"
    )


def test_deeply_nested_end_tags_close_matching_elements():
    assert (
        extract_without_wrapper(
            f"<div class=ad>{'<div>' * 300}buy{'</div>' * 300}now</div><p>text</p>"
        )
        == "text"
    )


def test_deeply_nested_nodes_have_unique_slots():
    root, _ = parse_html("<div>" * 5000)
    assert (
        len(set(slots(root.skeleton(), root.skeleton())))
        == len(list(root.walk()))
        == 5001
    )
