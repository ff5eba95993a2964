"""Tests comparing graph reports with brute-force results on sample data and edge-case graphs."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from quillwake.graphs import communities
from quillwake.reports import networks
from quillwake.schemas import LAKE, TOPIC_RECORD
from quillwake.session import settings
from quillwake.sources.dataset import read_table
from tests.support.build import make_change, make_event, make_df, make_record
from tests.support.compare import assert_rows, collect_rows

EXCLUDED_CHANGES = [
    make_change(user=None),
    make_change(wiki=None),
    make_change(bot="False"),
    make_change(type="log"),
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def sample_lake(spark, sample):
    return read_table(spark, sample("sf0.01"), "lake_changes")


def make_lake_df(spark, edits):
    rows = [make_change(user=str(user), title=str(title)) for user, title in edits]
    return make_df(spark, LAKE, rows + rows[:5] + EXCLUDED_CHANGES)


def group_pages_by_user(lake_df):
    pages_by_user = defaultdict(set)
    for user, wiki, title, change_type, bot in collect_rows(
        lake_df.select("user", "wiki", "title", "type", "bot")
    ):
        if (
            None not in (user, wiki, title)
            and change_type in ("edit", "new")
            and bot == "false"
        ):
            pages_by_user[user].add((wiki, title))
    return pages_by_user


def brute_force_components(lake_df):
    components = []
    for user, pages in group_pages_by_user(lake_df).items():
        users = {user}
        for component in [
            component for component in components if component[1] & pages
        ]:
            components.remove(component)
            users, pages = users | component[0], pages | component[1]
        components.append((users, pages))
    return [
        (user, min(users), len(users), len(pages))
        for users, pages in components
        for user in users
    ]


def brute_force_pagerank(lake_df):
    links = defaultdict(lambda: defaultdict(set))
    for wiki, title, comment in collect_rows(
        lake_df.select("wiki", "title", "comment").dropna()
    ):
        for text in re.findall(r"\[\[([^\[\]]*)\]\]", comment):
            if (target := re.split("[|#]", text)[0].strip(" ")) not in ("", title):
                links[wiki][title].add(target)
    ranks = {}
    for wiki, out_links in links.items():
        nodes = set(out_links).union(*out_links.values())
        scores = dict.fromkeys(nodes, 1 / len(nodes))
        for _ in range(20):
            dangling_mass = sum(scores[node] for node in nodes if node not in out_links)
            next_scores = dict.fromkeys(
                nodes, (0.15 + 0.85 * dangling_mass) / len(nodes)
            )
            for source, targets in out_links.items():
                for target in targets:
                    next_scores[target] += 0.85 * scores[source] / len(targets)
            scores = next_scores
        ranks |= {(wiki, node): score for node, score in scores.items()}
    return ranks


def assert_pagerank(lake_df):
    actual = collect_rows(networks.compute_link_pagerank(lake_df))
    expected = brute_force_pagerank(lake_df)
    assert len(actual) == len(expected)
    scores = {(wiki, title): score for wiki, title, score in actual}
    assert scores == pytest.approx(expected, abs=1e-10)


def test_connected_components_on_sample(sample_lake):
    assert_rows(
        networks.find_editor_components(sample_lake),
        brute_force_components(sample_lake),
    )


def test_connected_components_with_long_chain_hub_and_isolated_editors(spark):
    user_ids = random.Random(0).sample(range(10_000), 1_500)
    chain = [
        (user_id, f"link{n + step}")
        for n, user_id in enumerate(user_ids)
        for step in (0, 1)
    ]
    hub = [(f"fan{n}", "hub") for n in range(500)]
    lake_df = make_lake_df(
        spark, [*chain, *hub, ("hub", "own"), ("😀", "pair"), ("～", "pair")]
    )
    with settings(spark, NO_COALESCE_CONF):
        assert_rows(
            networks.find_editor_components(lake_df), brute_force_components(lake_df)
        )


@pytest.mark.parametrize(
    ("min_shared", "min_overlap"), [(3, Fraction(1, 4)), (1, Fraction(3, 5))]
)
def test_coeditor_pairs_are_exact_with_skewed_pages(
    spark, monkeypatch, min_shared, min_overlap
):
    monkeypatch.setattr("quillwake.operators.similarity._HOLDERS_PER_SALT", 20)
    rng = random.Random(0)
    edits = [
        (user, page)
        for user in range(300)
        for page in ("hot", "warm")
        if rng.random() < 0.8
    ]
    for user in range(300):
        edit_count = rng.choice([1, 2, 3, 5, 8, 12, 40, 300])
        edits += [(user, int(rng.expovariate(1 / 40))) for _ in range(edit_count)]
    lake_df = make_lake_df(spark, edits)
    expected = [
        (a, b, len(pages_a & pages_b), len(pages_a & pages_b) / len(pages_a | pages_b))
        for (a, pages_a), (b, pages_b) in combinations(
            sorted(group_pages_by_user(lake_df).items()), 2
        )
        if len(pages_a & pages_b)
        >= max(min_shared, min_overlap * len(pages_a | pages_b))
    ]
    assert_rows(
        networks.find_coeditor_pairs(lake_df, min_shared, min_overlap), expected
    )


def test_pagerank_on_sample(sample_lake):
    assert_pagerank(sample_lake)


def test_pagerank_with_cycles_dangling_nodes_and_malformed_links(spark):
    comments = {
        "A": "[[B]] [[ B |again]] [[A]] [[#top]] [[]] [[[C#s|x]]]",
        "B": "x" * 30_000 + "[[A]] [[un[closed]] [[two\nlines]]",
        "": "[[a]]",
        None: "[[A]]",
    }
    rows = [
        make_change(wiki=w, title=t, comment=c)
        for t, c in comments.items()
        for w in ("w", "v", None)
    ]
    assert_pagerank(make_df(spark, LAKE, rows[1:] * 2))


def test_long_branching_revision_chain_is_traced_to_root(spark):
    edges = [(n, n - 1) for n in range(1, 2_001)]
    edges += [(5_000, 10), (5_000, 20), (5_000, 4_999), (7, 7)]
    events = [make_event(revision={"new": new, "old": old}) for new, old in edges]
    events.append(make_event(wiki="other", revision={"new": "0009", "old": 8}))
    records_df = make_df(
        spark, TOPIC_RECORD, [make_record(n, event) for n, event in enumerate(events)]
    )
    expected = [("w", n, 1, n - 1) for n in range(1, 2_001)]
    expected += [("w", 5_000, 1, 20), ("other", 9, 9, 0)]
    assert_rows(networks.trace_revision_chains(records_df), expected)


def test_planted_communities_are_detected_despite_shared_hub_page(spark):
    rng = random.Random(0)
    users = [(community, member) for community in range(6) for member in range(25)]
    edits = [
        (user, (user[0], page)) for user in users for page in rng.sample(range(12), 5)
    ]
    edits += [(user, "sandbox") for user in users if rng.random() < 0.5]
    assignments = collect_rows(
        networks.detect_editor_communities(make_lake_df(spark, edits)).select(
            "user", "community"
        )
    )
    assert sorted(assignments) == sorted(
        (str(user), str((user[0], 0))) for user in users
    )


def test_communities_converge_with_high_modularity_on_sample(sample_lake, monkeypatch):
    modularity_history = []

    def spy_passes(edges, original=communities._passes):
        for users, modularity in original(edges):
            modularity_history.append(modularity)
            yield users, modularity

    monkeypatch.setattr(communities, "_passes", spy_passes)
    pages_by_user = group_pages_by_user(sample_lake)
    assignments = collect_rows(
        networks.detect_editor_communities(sample_lake).select("user", "community")
    )
    assert sorted(user for user, _ in assignments) == sorted(pages_by_user)

    editor_counts = defaultdict(Counter)
    for user, community in assignments:
        for page in pages_by_user[user]:
            editor_counts[page][community] += 1
    volumes = sum(editor_counts.values(), Counter())
    edge_count = volumes.total()
    modularity = sum(
        max(
            n - counts.total() * volumes[community] / edge_count
            for community, n in counts.items()
        )
        for counts in editor_counts.values()
    )
    assert modularity / edge_count > 0.7
    *accepted_scores, rejected_score = modularity_history
    assert (
        accepted_scores == sorted(accepted_scores)
        and rejected_score
        <= accepted_scores[-1] + 1e-9
        <= modularity / edge_count + 2e-9
    )
