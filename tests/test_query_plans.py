import random
import re
from pathlib import Path

import pytest

from grantline.analytics.influence import actor_influence
from grantline.functions.json import get_header
from grantline.operators import joins, messages, quality
from grantline.operators.communities import detect_communities
from grantline.plans import reports, snapshots
from grantline.plans.registry import discover_jobs
from grantline.sources.csv_files import read_lines
from grantline.sources.folders import ScratchSpace
from grantline.sources.log import FileLog
from grantline.sources.tables import read_table
from grantline.streaming.delivery import skip_empty_batches
from grantline.streaming.producer import SavedSnapshot, SnapshotProducer
from tests.support import made_up
from tests.support.tables import Tables


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def test_report_prunes_columns_and_scans_once(spark, odd, plan_of):
    [columns] = re.findall(
        "ReadSchema: struct<(.*)>",
        plan_of(reports.region_yearly_growth(spark, odd.dir)),
    )
    assert (
        columns
        == "date_de_notification:string,total_autorise:double,libelle_region:string"
    )


def test_snapshot_diff_pushes_down_poll_id_filters(spark, odd, plan_of):
    pushed_filters = " ".join(
        re.findall(
            "PushedFilters: .*", plan_of(snapshots.snapshot_diff(spark, odd.dir))
        )
    )
    assert set(re.findall(r"EqualTo\(poll_id,(\d+)\)", pushed_filters)) == {"11", "12"}


def test_message_json_is_parsed_once_when_filtering_on_multiple_fields(
    spark, odd, plan_of
):
    records_df = messages.parse_records(
        read_table(spark, odd.dir, "topic_messages"), "acteur", "total_autorise"
    )
    assert (
        plan_of(records_df.filter("acteur != '' AND total_autorise > 0")).count(
            "from_json"
        )
        == 1
    )


def test_first_poll_is_published_from_cache(folder, tmp_path):
    leaf_names = []

    class SpyLog(FileLog):
        def append(self, name, df):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            leaf_names.extend(leaves.apply(i).nodeName() for i in range(leaves.size()))
            return super().append(name, df)

    polls = [made_up.make_poll(1, "code_projet")]
    lines = made_up.make_snapshot_lines(1, ["P1", "P2"])
    tables = Tables.write(tmp_path / "in", polls=polls, snapshot_lines=lines)
    assert (
        SnapshotProducer(
            tables.dir, SpyLog(folder / "log"), SavedSnapshot(folder / "state")
        ).run()
        == 2
    )
    assert leaf_names == ["InMemoryRelation"]


def test_poll_fingerprints_are_shuffled_once(folder, tmp_path, monkeypatch, work_of):
    monkeypatch.setattr("grantline.streaming.producer.spread", lambda df: df)
    polls = [made_up.make_poll(poll_id, "code_projet") for poll_id in range(3)]
    lines = [
        line
        for n in range(3)
        for line in made_up.make_snapshot_lines(
            n, [f"P{code}" for code in range(1_000 + n)]
        )
    ]
    tables = Tables.write(tmp_path / "in", polls=polls, snapshot_lines=lines)
    producer = SnapshotProducer(
        tables.dir, FileLog(folder / "log"), SavedSnapshot(folder / "state")
    )
    assert work_of(producer.run)["rows_shuffled"] < 1_100
    assert producer.n_sent == producer.saved.read(2).count() == 1_002


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_edge_case_output_matches_with_and_without_broadcast(
    folder, tmp_path, monkeypatch, configure, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = {
        -1: ["P1", "P1", None],
        0: [],
        1: ["P1", "NA", "", "P2", "P2"],
        2**40: ["null", "P3"],
    }
    polls = [
        made_up.make_poll(1, "code_projet") | {"poll_id": poll_id} for poll_id in texts
    ]
    lines = [
        line
        for poll_id in texts
        for line in made_up.make_snapshot_lines(poll_id, texts[poll_id])
    ]
    tables = Tables.write(
        tmp_path / "in", polls=polls, snapshot_lines=lines + lines[-1:]
    )
    log = FileLog(folder / "log")
    SnapshotProducer(tables.dir, log, SavedSnapshot(folder / "state")).run()
    sent_df = log.read().select(
        get_header("poll_id", "bigint"), get_header("line_no", "bigint")
    )
    assert sorted(sent_df.collect()) == [
        (-1, 1),
        (-1, 4),
        (1, 4),
        (1, 10),
        (1, 13),
        (2**40, 4),
        (2**40, 4),
    ]


def test_empty_batch_check_short_circuits_on_first_partition(spark, work_of):
    written_batch_ids = []
    write = skip_empty_batches(lambda _, batch_id: written_batch_ids.append(batch_id))
    assert (
        work_of(lambda: write(spark.range(16, numPartitions=16), 0))["rows_read"] == 1
    )
    for batch_id, condition in enumerate(["id = 15", "id = 16"], start=1):
        write(spark.range(16, numPartitions=16).filter(condition), batch_id)
    assert written_batch_ids == [0, 1]


def test_deduplication_avoids_sort_and_shuffle(spark, odd, plan_of):
    plan = plan_of(quality.deduplicate_records(read_table(spark, odd.dir, "fundings")))
    assert not re.search("Sort|hashpartitioning", plan)


@pytest.mark.parametrize(
    "broadcast_rows, bytes_per_row", [(joins.BROADCAST_ROWS, 50), (0, 200)]
)
def test_version_conflicts_shuffle_full_rows_only_for_conflicting_keys(
    spark, tmp_path, monkeypatch, configure, work_of, broadcast_rows, bytes_per_row
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(0)
    text_cols = (
        "libelle_projet",
        "description_courte",
        "action",
        "programme",
        "volet",
        "siret",
    )
    fundings = [
        {"uuid": str(n), "code_projet": f"P{n % 1_990}", "acteur": "A"}
        | {c: rng.randbytes(50).hex() for c in text_cols}
        for n in range(2_000)
    ]
    df = read_table(
        spark, Tables.write(tmp_path / "in", fundings=fundings).dir, "fundings"
    )
    conflicts = []
    metrics = work_of(
        lambda: conflicts.extend(quality.find_version_conflicts(df).collect())
    )
    assert sorted(row.code_projet for row in conflicts) == [f"P{n}" for n in range(10)]
    assert metrics["bytes_shuffled"] < bytes_per_row * len(fundings)


def test_read_lines_shuffles_only_multiline_record_fragments(spark, tmp_path, plan_of):
    (tmp_path / "list.csv").write_text('acteur\n"A\nB"\n')
    assert re.findall(
        r"hashpartitioning\((\w+)", plan_of(read_lines(spark, str(tmp_path)))
    ) == ["line_no"]


@pytest.mark.parametrize(
    "name", ["actor_influence", "partner_communities", "description_topics"]
)
def test_iterative_jobs_clean_up_intermediate_tables(spark, odd, name):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("grantline-*"))
    discover_jobs()[name](spark, odd.dir)
    assert len(set(checkpoint_dir.glob("grantline-*")) - paths_before) <= 2


@pytest.fixture
def stored_tables(monkeypatch):
    """Record the column types of each intermediate table, in write order."""
    schemas, original_store = [], ScratchSpace.store

    def spy_store(scratch, df, **options):
        schemas.append(dict(df.dtypes))
        return original_store(scratch, df, **options)

    monkeypatch.setattr(ScratchSpace, "store", spy_store)
    return schemas


def test_influence_scores_use_integer_node_ids(spark, odd, stored_tables):
    actor_influence(read_table(spark, odd.dir, "fundings"), steps=1)
    assert [
        schema["node"] for schema in stored_tables if {"node", "score"} <= schema.keys()
    ] == ["bigint"]


def test_community_merging_uses_integer_node_ids(spark, stored_tables):
    detect_communities(
        spark.sql(
            "SELECT * FROM VALUES ('a', 'b'), ('c', 'd') AS edges(node, neighbour)"
        ),
        min_gain=2,
    )
    step_schemas = [
        schema
        for schema in stored_tables
        if schema.keys() & {"weight", "choice", "here"}
    ]
    assert len(step_schemas) >= 4 and all(
        "string" not in schema.values() for schema in step_schemas
    )


@pytest.mark.parametrize(
    "name",
    [
        "funding_within_radius",
        "actor_name_matches",
        "repeat_partners",
        "interregional_links",
        "region_specialisation",
    ],
)
def test_pairwise_and_grid_jobs_use_equi_joins_without_python_udfs(
    spark, odd, plan_of, name
):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        plan_of(discover_jobs()[name](spark, odd.dir)),
    )
