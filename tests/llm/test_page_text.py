from agora.llm import page_text

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body><nav><ul><li><a href="/a">Menu</a></li><li><a href="/b">More menu</a></li></ul></nav>
<div class="ad">Buy this advert now</div><{mark}><h1>A  headline</h1><p>First &amp; best <b>bold</b> words of the text
go on&nbsp;here.</p><!-- note --><p>Second part with enough words to count.<p>Third, never closed</{mark}>
<section class="comments"><p>A reader writes many words here that do not belong.</p></section>
<footer>&copy; nobody</footer></body></html>"""
TEXT = "A headline\nFirst & best bold words of the text go on here.\nSecond part with enough words to count.\nThird, never closed"


def pages(spark, rows):
    return spark.createDataFrame([(i, "u", r, "x") for i, r in enumerate(rows)], "page_id long, url string, html string, text string")


def test_main_text_with_and_without_its_mark(spark):
    rows = [PAGE.format(mark="article")] * 6 + [PAGE.format(mark="div")]
    assert [r.text for r in page_text.extract(pages(spark, rows)).orderBy("page_id").collect()] == [TEXT] * 7


def test_odd_pages(spark):
    rows = [None, "", "no markup at all", "<p>unclosed <b>text", "<<<>>> &bogus; &#0; <", "<script>only()</script>", "<p>" + "long text " * 100_000]
    found = [r.text for r in page_text.extract(pages(spark, rows)).orderBy("page_id").collect()]
    assert found[:4] == ["", "", "no markup at all", "unclosed text"]
    assert found[5] == "" and found[6] == ("long text " * 100_000).strip()
    assert page_text.extract(pages(spark, [])).collect() == []


def test_text_inside_a_form_or_an_element_named_after_its_sidebar(spark):
    whole = PAGE.format(mark="div")
    rows = [PAGE.format(mark="article")] * 6
    for start, end in [("<form>", "</form>"), ('<div class="content with-sidebar">', "</div>"), ('<form><div class="has-comments">', "</div></form>")]:
        for page in (whole, PAGE.format(mark="article")):
            rows.append(page.replace("<body>", f"<body>{start}").replace("</body>", f"{end}</body>"))
            rows.append(page.replace("<h1>", f"{start}<h1>").replace("never closed", f"never closed{end}"))
    assert [r.text for r in page_text.extract(pages(spark, rows)).orderBy("page_id").collect()] == [TEXT] * len(rows)
    # Also if every marked page is inside a form, and if no page is marked.
    wrapped = [r for r in rows if "<body><form>" in r and "<article>" in r] * 6
    assert [r.text for r in page_text.extract(pages(spark, wrapped)).collect()] == [TEXT] * len(wrapped)
    unmarked = ["<body><form><p>" + "Some words of text. " * 9 + "</p><div class=comments><p>" + "A reader. " * 9 + "</p></div></form>"]
    assert [r.text for r in page_text.extract(pages(spark, unmarked)).collect()] == [("Some words of text. " * 9).strip()]


def test_paragraphs_in_scripts_without_spaces(spark):
    chinese = ["今天的天气很好，我们一起去公园散步。", "晚上回家以后，大家坐在一起吃饭聊天。"]
    thai = ["วันนี้อากาศดีมากเราไปเดินเล่นที่สวน", "ตอนเย็นเรากลับบ้านและกินข้าวด้วยกัน"]
    japanese = ["今日はとても良い天気なので公園へ行きます。", "夜は家に帰ってみんなでご飯を食べます。"]
    encoded = ["".join(f"&#{ord(c)};" for c in t) for t in chinese]
    rows = ["<div>" + "".join(f"<p>{t}</p></div><div>" for t in texts) + "</div>" for texts in (chinese, thai, japanese, encoded)]
    expected = ["\n".join(texts) for texts in (chinese, thai, japanese, chinese)]
    assert [r.text for r in page_text.extract(pages(spark, rows)).orderBy("page_id").collect()] == expected
    # One costly pair of tags inside the text does not cut off the rest.
    assert page_text.main_text(rows[0], {"tag p": -4.0, "tag div": -0.1}) == expected[0]
    assert [page_text.word_count(t) for t in ("", "two words", "été à", "한국어 단어", "用Spark写", "中文")] == [0, 2, 2, 2, 2, 1]


def test_names_that_begin_like_a_script_and_the_header_of_an_article():
    """Only an article's own header has its headline."""
    prose = "Plain words of the story go on and on here. " * 5
    page = (
        f"<body><header><h1>The site</h1></header><article><header><h1>A long river</h1></header><style-guide>x</style-guide>"
        f"<p>{prose}</p><script>hidden()</script ><style >p {{}}</style><p>{prose}</p></article></body>"
    )
    lines = page_text.main_text(page, {"tag style-guide": -0.1}).split("\n")
    assert lines[0] == "A long river" and lines[-1] == prose.strip() and "hidden" not in "".join(lines) and "The site" not in lines
