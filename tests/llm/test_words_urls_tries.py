"""Spelling groups, address rules and the conversation tree against plain computations.

All words, addresses and chat turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from marketlake.llm.prefix_trie import prefix_trie
from marketlake.llm.spelling import document_words, group_spellings
from marketlake.llm.url_rules import UrlMatcher, UrlRule, by_precedence, judge_urls


def one_edit(word: str, letters: str) -> set[str]:
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return (changed | {a + c + b for a, b in cuts for c in letters}) - {word}


def test_spelling_groups_match_trying_every_edit(spark):
    draw = random.Random(5)
    letters = "abcéÿ"
    counts = Counter({"".join(draw.choice(letters) for _ in range(draw.randrange(5, 10))): draw.choice([3, 5, 6, 30, 200]) for _ in range(150)})
    for word in list(counts)[:100]:
        counts[draw.choice(sorted(one_edit(word, letters)))] += draw.choice([5, 9, 40, 1500])
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: one_edit(w, letters) & kept.keys() for w in kept}
    best = {w: min(near[w], key=lambda o: (-kept[o], o)) for w in kept if near[w]}
    form = {w: o for w, o in best.items() if kept[o] >= 5 * kept[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    rows = [(w, "x", 1) for w in counts.elements()] + [(None, "x", 1)] * 9
    words = spark.createDataFrame(rows, "word string, near string, n int").repartition(5)
    got = {tuple(r) for r in group_spellings(words).collect()}
    assert got == {(w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items()}
    assert any(root(w) != o for w, o in form.items())
    assert group_spellings(words.where("false")).count() == 0


def test_words_of_whole_texts(spark):
    long_text = "Ab cd-É×e " * 20_000 + "z" * 100_000
    texts = [(1, long_text), (1, "Ab 12 ab"), (2, None), (3, ""), (4, "1 2"), (None, "Ñandú\nx")]
    docs = spark.createDataFrame([(i, t, "w") for i, t in texts], "doc_id long, text string, word string")
    got = Counter(tuple(r) for r in document_words(docs).collect())
    want = Counter()
    for doc_id, text in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            want[doc_id, "".join(c.lower() if c.isascii() else c for c in run)] += 1
    assert got == want


def fits(rule: UrlRule, host: str, path: str) -> bool:
    def pattern(text: str, wild: str) -> str:
        return wild.join(map(re.escape, text.split("*")))

    below = r"(?:.*\.)?" if rule.host else ".*"
    return bool(re.fullmatch(below + pattern(rule.host, ".*"), host, re.S) and re.match(pattern(rule.path, ".*"), path, re.S))


def test_rules_match_trying_each(spark):
    rules = by_precedence(
        [
            UrlRule("block", "net", "/"), UrlRule("allow", "a.net", "/en/"), UrlRule("block", "*ads*.com", "/"),
            UrlRule("allow", "ads.com", "/*/free/"), UrlRule("block", "", "/tmp*x"), UrlRule("allow", "b.com", "/é"),
        ]
        + [UrlRule("block", f"site{i}.org", "/p*q/") for i in range(40)]
    )
    matcher, draw = UrlMatcher(rules), random.Random(2)
    hosts = ["net", "a.net", "x.a.net", "xa.net", "ads.com", "my.ads2.com", "b.com", "site7.org", "w.site39.org", "", "net.com"]
    pieces = ["", "/", "/en/", "/en", "/x/free/", "/tmp/abx", "/é", "/p/1q/", "/a.net/en/", "q/", "*"]
    for _ in range(3000):
        host, path = draw.choice(hosts), "".join(draw.choice(pieces) for _ in range(3))
        path = path if path.startswith("/") else ""
        want = next((n for n, rule in enumerate(rules) if fits(rule, host, path)), None)
        assert matcher.first(host, path) == want, (host, path)


def test_address_parts_and_verdicts(spark):
    urls = [
        (1, "https://M.Example.NET/EN/1?x=/en/"), (2, "http://example.net/en/1#a"), (2, "http://example.net/en/1#a"),
        (3, None), (4, "no address"), (5, "x://example.com"), (6, "http://é.org/fr/\n?"), (None, "http://a.net?b"),
        (7, "http://a.net/" + "y" * 300_000),
    ]
    pages = spark.createDataFrame([(i, u, "h", "r") for i, u in urls], "page_id long, url string, host string, rule string")
    rows = [tuple(r) for r in judge_urls(pages).collect()]
    assert Counter(r[:1] + r[3:] for r in rows) == Counter(
        [
            (1, "net/", "block"), (2, "example.net/en/", "allow"), (2, "example.net/en/", "allow"), (3, None, "allow"),
            (4, None, "allow"), (5, None, "allow"), (6, "org/fr/", "allow"), (None, None, "allow"), (7, "net/", "block"),
        ]
    )
    parts = {r[0]: r[1:3] for r in rows}
    assert parts[1] == ("m.example.net", "/EN/1") and parts[3] == parts[4] == ("", "") and parts[6] == ("é.org", "/fr/\n")
    assert judge_urls(pages, rules=[], otherwise="block").where("verdict = 'block' AND rule IS NULL").count() == len(urls)
    assert judge_urls(pages.where("false")).count() == 0


def tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, children = defaultdict(list), Counter()
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


@pytest.mark.parametrize("block_size", [1, 3, 8, 2000])
def test_tree_matches_comparing_all_prefixes(spark, block_size):
    draw = random.Random(block_size)
    turns = [("user", "hi"), ("user", "hé" * 40), ("bot", "hi"), ("", ""), ("bot", "")]
    conversations = {i: [draw.choice(turns) for _ in range(draw.randrange(1, 5))] for i in range(60)}
    conversations |= {i: conversations[0] for i in range(100, 130)} | {-5: [], 10**12: []}
    conversations[7] = [turns[0]] * 500
    rows = [
        (c, None if n == 0 else n, role or None, text or None, 1)
        for c, taken in conversations.items() for n, (role, text) in enumerate(taken)
    ]
    frame = spark.createDataFrame([*rows, (None, 1, "user", "hi", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_trie(frame.repartition(4), ids, block_size).collect()]
    assert len(got) == len(set(got)) and set(got) == tree(conversations)


def test_tree_without_conversations(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(nothing).count() == 0
