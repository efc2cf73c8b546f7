"""URL verdicts against a plain version that walks the same tree page by page."""

import random
import re
from collections import defaultdict

from riskwell.llm import url_filter

# Made-up addresses and rules.
RULES = [("com/", "allow"), ("shop.com/en/", "block"), ("net/a/b/c/ads/", "block"), ("net/a/b/c/ok/", "allow")]


def plain_verdicts(urls, rare=5, many=20, similar=2.0):
    pages = []
    for url in urls:
        host, path = re.fullmatch(r".*?://([^/?#]*)([^?#]*).*", url).groups()
        host = host.lower()
        fits = [(r, v) for r, v in RULES for d, _, p in [r.partition("/")] if f".{host}".endswith("." + d) and path.startswith("/" + p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, None))
        suspect = any(word in url_filter.SUSPECT for word in re.split(r"[.-]", host))
        example = 1 if suspect or verdict == "block" else 0 if verdict else None
        parts = ["*" if re.search(url_filter.VARIABLE, s) else s for s in path[1:].split("/")]
        pages.append((rule, verdict, example, [*(parts + [""] * 3)[:3], "/".join(parts[3:])], [host]))

    def share(group):
        known = [p[2] for p in group if p[2] is not None]
        return (sum(known) / len(known) if known else None), len(known)

    for level in range(4):
        families = defaultdict(lambda: defaultdict(list))
        for page in pages:
            families[tuple(page[4])][page[3][level]].append(page)
        for branches in families.values():
            overall, _ = share([p for group in branches.values() for p in group])
            for name, group in branches.items():
                own, known = share(group)
                alike = own is not None and abs(own - overall) <= similar * (overall * (1 - overall) / known) ** 0.5
                merged = name and (len(group) < rare and len(branches) >= many or alike)
                for page in group:
                    page[4].append("*" if merged else name)
    templates = defaultdict(list)
    for page in pages:
        templates[tuple(page[4])].append(page)
    bad = {t: (sum(p[2] or 0 for p in g) + 0.4) / (sum(p[2] is not None for p in g) + 4) >= 0.6 for t, g in templates.items()}
    return [(rule, verdict or ("block" if bad[tuple(node)] else "allow"), "/".join(node)) for rule, verdict, _, _, node in pages]


def judged(spark, urls):
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    return [(r.rule, r.verdict, r.template) for r in sorted(rows, key=lambda r: r.page_id)]


def test_verdicts_equal_a_plain_walk(spark):
    draw = random.Random(4)
    hosts = ["shop.com", "x.net", "casino.org", "News.org", "adult-news.org"]
    names = ["en", "a", "b", "c", "ads", "ok", "17", "2024-01-02.html", "", *(f"p{i}x" for i in range(30))]
    urls = [f"http://{draw.choice(hosts)}/" + "/".join(draw.choices(names, k=draw.randint(0, 6))) for _ in range(1500)]
    urls += [f"http://x.net/a/b/c/{draw.choice(['ads', 'ok', 'new'])}/{i}" for i in range(200)]
    assert judged(spark, urls) == plain_verdicts(urls)


def test_sections_deep_in_a_path_are_judged_apart(spark):
    urls = [f"http://x.net/a/b/c/{section}/{i}" for section in ("ads", "story") for i in range(20)]
    assert [v for _, v, _ in judged(spark, urls)] == ["block"] * 20 + ["allow"] * 20
