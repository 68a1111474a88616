import itertools
import random
import re
from collections import Counter

import pytest

from grantline.analytics.influence import actor_influence
from grantline.analytics.partners import get_actor_project_edges, repeat_partners
from grantline.operators.communities import detect_communities, resolve_merge_roots
from grantline.operators.components import connected_components
from grantline.plans import discovery as jobs
from grantline.plans.sql import build_job_sql
from grantline.schema import COMMUNE_NAME
from grantline.sources.folders import ScratchSpace, materialise
from grantline.sources.tables import read_table
from tests.support import by_hand
from tests.support.tables import Tables, assert_same_rows, collect_rows


def get_edges(data):
    pairs = {
        (row["siren"], row["code_projet"])
        for row in by_hand.nullify_nan_markers(data["fundings"])
    }
    return [pair for pair in pairs if None not in pair]


def write_tables_from_edges(data_dir, edges):
    rows = [
        {"uuid": str(n), "siren": str(actor), "code_projet": str(project)}
        for n, (actor, project) in enumerate(edges)
    ]
    return Tables.write(data_dir, fundings=rows)


def test_partner_networks_match_connected_components(spark, data):
    expected = []
    for nodes in by_hand.find_connected_components(
        (("actor", siren), ("project", code)) for siren, code in get_edges(data)
    ):
        sirens = [name for node_type, name in nodes if node_type == "actor"]
        network = {
            "network": min(sirens),
            "n_actors": len(sirens),
            "n_projects": len(nodes) - len(sirens),
        }
        expected += [{"siren": siren, **network} for siren in sirens]
    assert_same_rows(jobs.partner_components(spark, data.dir), expected)


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain_df = spark.range(3_000).selectExpr("id AS node", "id + 1 AS neighbour")
    star_df = spark.range(5_000, 9_000).selectExpr("id AS node", "7000L AS neighbour")
    sizes_df = (
        connected_components(chain_df.union(star_df)).groupBy("component").count()
    )
    assert sorted(row["count"] for row in sizes_df.collect()) == [3_001, 4_000]


def test_components_are_merged_across_small_partitions_and_batches(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "1",
        }
    )
    rng = random.Random(0)
    edges = [(rng.randrange(2_000), rng.randrange(2_000)) for _ in range(1_200)]
    edges += [(n, n + 1) for n in range(3_000, 3_600)] + [
        (4_000, n) for n in range(4_001, 4_900)
    ]
    result = collect_rows(
        connected_components(spark.createDataFrame(edges, "node long, neighbour long"))
    )
    components = [
        sorted(row["node"] for row in rows)
        for rows in by_hand.group_rows(result, "component").values()
    ]
    assert sorted(components) == sorted(
        map(
            sorted,
            by_hand.find_connected_components(
                edge for edge in edges if edge[0] != edge[1]
            ),
        )
    )


def test_rows_linked_transitively_by_match_keys_resolve_to_one_organisation(
    spark, data
):
    edges = []
    for row in by_hand.nullify_nan_markers(data["fundings"]):
        match_keys = [
            (code, row[code])
            for code, n in (("siren", 9), ("siret", 14))
            if re.fullmatch("[0-9]" * n, row[code] or "")
        ]
        name = by_hand.normalised(row["acteur"] or "").strip("_")
        if name and row[COMMUNE_NAME] is not None:
            match_keys.append(("name", (name, row[COMMUNE_NAME])))
        edges += [
            (("row", row["uuid"]), node) for node in [("row", row["uuid"]), *match_keys]
        ]
    expected = []
    for nodes in by_hand.find_connected_components(edges):
        uuids = [name for node_type, name in nodes if node_type == "row"]
        organisation = {"organisation": min(uuids), "n_rows": len(uuids)}
        expected += [{"uuid": uuid, **organisation} for uuid in uuids]
    assert_same_rows(jobs.actor_identity_resolution(spark, data.dir), expected)


def expected_influence(edges, n_iterations):
    n_projects = Counter(siren for siren, _ in edges)
    n_actors = Counter(code for _, code in edges)
    scores = {siren: 1 / len(n_projects) for siren in n_projects}
    for _ in range(n_iterations):
        project_scores, contributions = Counter(), Counter()
        for siren, code in edges:
            project_scores[code] += scores[siren] / n_projects[siren]
        for siren, code in edges:
            contributions[siren] += project_scores[code] / n_actors[code]
        scores = {
            siren: 0.15 / len(scores) + 0.85 * contributions[siren] for siren in scores
        }
    return [
        {"siren": siren, "n_projects": n_projects[siren], "score": score}
        for siren, score in scores.items()
    ]


def test_influence_matches_pagerank_after_twenty_iterations(spark, data):
    assert_same_rows(
        jobs.actor_influence(spark, data.dir),
        expected_influence(get_edges(data), 20),
        tolerance=1e-12,
    )


def test_sharding_hot_nodes_does_not_change_influence(spark, odd):
    sharded_df = actor_influence(
        read_table(spark, odd.dir, "fundings"), steps=3, shard_links=4
    )
    assert_same_rows(sharded_df, expected_influence(get_edges(odd), 3), tolerance=1e-12)


@pytest.mark.parametrize("seed", range(3))
def test_repeat_partners_matches_sql_with_skewed_degrees_and_small_tiles(
    spark, tmp_path, seed
):
    rng = random.Random(seed)
    tables = write_tables_from_edges(
        tmp_path,
        [
            (int(60 * rng.random() ** 2), int(40 * rng.random() ** 3))
            for _ in range(400)
        ],
    )
    actual_df = repeat_partners(
        read_table(spark, tables.dir, "fundings"), tile_actors=3
    )
    assert_same_rows(
        actual_df, tables.query(build_job_sql("repeat_partners")), tolerance=1e-12
    )


def test_repeat_partners_avoids_pair_explosion_for_hub_project_and_actor(spark):
    edges_expr = "stack(4, 'a' || id, 'huge', 'a' || id, 'own' || id, 'hub', 'own' || id, 'hub', 'huge')"
    actual_df = repeat_partners(
        spark.range(200_000).selectExpr(f"{edges_expr} AS (siren, code_projet)")
    )
    assert [
        tuple(row) for row in actual_df.groupBy("siren_b", "n_shared").count().collect()
    ] == [("hub", 2, 200_000)]


def test_planted_communities_are_detected_despite_hub_and_bridges(spark, tmp_path):
    rng, edges = random.Random(0), []
    for group, project in itertools.product("abcde", range(25)):
        edges += [
            (f"{group}{member}", f"{group}{project}")
            for member in rng.sample(range(10), 4)
        ]
        edges += [("hub", f"{group}{project}")] if project < 8 else []
    edges += [("a0", "b0"), ("c0", "d0")]
    rows = [
        row
        for row in collect_rows(
            jobs.partner_communities(
                spark, write_tables_from_edges(tmp_path, edges).dir
            )
        )
        if row["siren"] != "hub"
    ]
    assert len(rows) == 50
    assert all(row["community"] == row["siren"][0] + "0" for row in rows)


def test_communities_partition_components_and_keep_most_edges_internal(spark, data):
    edges = get_edges(data)
    rows = collect_rows(jobs.partner_communities(spark, data.dir))
    assert sorted(row["siren"] for row in rows) == sorted({siren for siren, _ in edges})
    components = by_hand.find_connected_components(
        (siren, ("project", code)) for siren, code in edges
    )
    component_by_node = {
        node: index for index, nodes in enumerate(components) for node in nodes
    }
    for (community,), members in by_hand.group_rows(rows, "community").items():
        assert community == min(member["siren"] for member in members)
        assert {member["n_actors"] for member in members} == {len(members)}
        assert {component_by_node[member["siren"]] for member in members} == {
            component_by_node[community]
        }
        assert len(members) < len(rows) / 2
    assert sum(row["inside_share"] for row in rows) >= 0.6 * len(rows)


def test_resolve_merge_roots_follows_long_chain_to_root(spark):
    chain = [(node, node + 1) for node in range(40)] + [(40, 39)]
    self_loop = [(50, 50)]
    cycle = [(60, 61), (61, 62), (62, 60)]
    with ScratchSpace() as scratch:
        merge_targets_df = spark.createDataFrame(
            chain + self_loop + cycle, "node long, choice long"
        )
        root_by_node = dict(resolve_merge_roots(merge_targets_df, scratch).collect())
    assert root_by_node == dict.fromkeys(range(41), 39) | {
        node: node for node in (50, 60, 61, 62)
    }


def test_communities_have_high_modularity_on_largest_sample(spark, sample_folders):
    actor_projects_df = get_actor_project_edges(
        read_table(spark, str(sample_folders / "sf0.1"), "fundings")
    )
    edges_df = materialise(
        actor_projects_df.selectExpr(
            "'actor:' || siren AS node", "'project:' || code_projet AS neighbour"
        )
    )
    community_by_node = dict(detect_communities(edges_df).collect())
    edge_communities = [
        (community_by_node[src], community_by_node[dst])
        for src, dst in edges_df.collect()
    ]
    volumes = Counter(community for pair in edge_communities for community in pair)
    internal_edge_share = sum(src == dst for src, dst in edge_communities) / len(
        edge_communities
    )
    assert (
        internal_edge_share
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        >= 0.806
    )
