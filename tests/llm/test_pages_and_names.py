"""Page texts that class names or drawings used to hide, and stages over columns named like their own. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.llm import mainhtml, neardup, quality

STORY = "The ferry left at dawn, with nine people and a goat on board, and nobody spoke until the island was out of sight."


@pytest.mark.parametrize("html", [
    f'<div class="layout has-sidebar"><article><p>{STORY}</p></article></div>',
    f'<article><svg width="9"/><p>{STORY}</p></article>',
    f'<article><section class="related-work"><p>{STORY}</p></section></article>',
])
def test_articles_stay(html):
    assert mainhtml.main_text(f"<body><nav>Home</nav>{html}<footer>Imprint</footer></body>") == STORY


def test_sidebars_still_go():
    html = f'<article><p>{STORY}</p></article><div class="page-sidebar"><p>{STORY} Again.</p></div>'
    assert mainhtml.main_text(html) == STORY


def test_stages_keep_columns_named_like_their_own(spark, docs):
    extra = ["middle", "spread", "band", "band_lang", "dropped", "_dropped", "kept", "quality"]
    named = docs.withColumns({name: F.lit("x") for name in extra})
    for stage in (quality.keep_good, neardup.keep_one_of_each):
        out = stage(spark, named, "")
        assert out.columns == named.columns and out.where("middle = 'x' AND _dropped = 'x'").count() == out.count() > 0
