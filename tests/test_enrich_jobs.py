"""Tests for the metadata and captioning jobs, using live services backed by fake transports."""

import base64
import json
import uuid

import pytest

from pixledger import schemas
from pixledger.operators.captions import CaptionConf
from pixledger.operators.metadata import find_rejected_paths
from pixledger.operators.quality import persistent_failures
from pixledger.plans import enrich
from pixledger.plans.refresh import Stages, full_refresh
from pixledger.plans.sync import SyncOptions
from pixledger.queries.services import CALLS_AFTER_OUTAGE_SQL, enrich_through_outage
from pixledger.schemas import CAPTIONS, CATALOG, LOG, METADATA, SERVICE_REPLIES
from pixledger.sources.calling import CallPolicy
from pixledger.sources.services import live_service, recorded_service
from pixledger.sources.transports import offline_outage
from pixledger.sources.warehouse import Warehouse
from tests.comparing import assert_matches_sql, collect_as_dict, rows
from tests.hardships import stopped_after
from tests.libraries import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_empty_library,
    catalogued,
    create_df,
    listed,
    create_listing_df,
    build_metadata_body,
    write_library,
)


class RecordingTransport:
    """Transport wrapper that writes each request to a file, so calls are recorded across processes."""

    def __init__(self, folder, transport):
        def record_request(request):
            (folder / uuid.uuid4().hex).write_text(request)
            return transport(json.loads(request))

        folder.mkdir()
        self.folder = folder
        self.transport = record_request
        self.service = live_service(record_request, tasks=2)

    def asked(self, key):
        return sorted(
            json.loads(request_file.read_text())[key]
            for request_file in self.folder.iterdir()
        )


@pytest.fixture
def extractor(tmp_path):
    def transport(request):
        if request["path"] == "slow":
            raise TimeoutError
        if request["path"] == "cut off":
            raise ConnectionResetError
        body = json.dumps(
            {"hash": request["path"].upper(), "exif": {"k": "v"}, "preview": "QQ=="}
        )
        return {"refused": (404, "no such file"), "garbled": (200, body[:-1])}.get(
            request["path"], (200, body)
        )

    return RecordingTransport(tmp_path / "calls", transport)


@pytest.fixture
def model(tmp_path):
    def transport(request):
        image = base64.b64decode(request["images"][0]).decode()
        return (
            (503, "busy")
            if image == "hard"
            else (200, json.dumps({"response": f"{request['prompt']} {image}"}))
        )

    return RecordingTransport(tmp_path / "calls", transport)


def make_unenriched_warehouse(spark, folder, paths):
    log = [(path, DAY_1, None, None, None) for path in paths if path != "unlogged"]
    return Warehouse(
        spark,
        write_library(folder / "state", {CATALOG: map(catalogued, paths), LOG: log}),
    )


def make_uncaptioned_warehouse(spark, folder):
    previews = {
        "a1": b"cat",
        "a2": b"cat again",
        "a3": None,
        "b1": b"hard",
        "c1": b"dog",
        "d1": None,
        "e1": b"old",
    }
    library = {
        METADATA: [
            (path, path[0], None, preview) for path, preview in previews.items()
        ],
        LOG: [(path, DAY_1, DAY_1, None, path[0]) for path in previews],
        CAPTIONS: [("e", 7, "", DAY_1)],
    }
    return Warehouse(spark, write_library(folder / "state", library))


def test_failed_calls_are_recorded_and_retried_on_next_run(spark, tmp_path, extractor):
    paths = ["fine", "garbled", "refused", "slow", "unlogged"]
    state = make_unenriched_warehouse(spark, tmp_path, paths)
    enrich.update_metadata(state, extractor.service, DAY_2)
    assert extractor.asked("path") == paths
    assert rows(state[METADATA]) == [
        (path, path.upper(), '{"k":"v"}', b"A") for path in ("fine", "unlogged")
    ]
    assert rows(state[LOG].dropna(subset=["hash"])) == [
        ("fine", DAY_1, DAY_2, None, "FINE")
    ]
    failures = collect_as_dict(
        state[schemas.METADATA_FAILURES], "abs_filename", "outcome"
    )
    assert failures == {
        "garbled": "bad_body",
        "refused": "http_error",
        "slow": "no_reply",
    }

    rerun_result = enrich.update_metadata(state, extractor.service, DAY_2)
    assert collect_as_dict(rerun_result, "abs_filename", "outcome") == failures | {
        "fine": "ok",
        "unlogged": "ok",
    }
    enrich.update_metadata(
        state,
        extractor.service,
        DAY_3,
        skip=find_rejected_paths(state[schemas.METADATA_FAILURES]),
    )
    assert extractor.asked("path") == sorted([*paths, "garbled", "slow"])
    assert rows(state[schemas.METADATA_RUNS]) == [(DAY_2, 5, 2, 3), (DAY_3, 2, 0, 2)]


@pytest.mark.parametrize("amid_calls", [True, False])
def test_restarted_metadata_run_reuses_saved_responses(
    spark, tmp_path, extractor, amid_calls
):
    def crashing_transport(
        request, calls=iter(range(25)), transport=extractor.transport
    ):
        if next(calls, None) is None:
            raise KeyboardInterrupt("stopped by the test")
        return transport(request)

    paths = [f"file {n:02}" for n in range(29)] + ["slow"]
    service = (
        live_service(crashing_transport, tasks=1, calls_per_task=1)
        if amid_calls
        else extractor.service
    )
    with stopped_after(1):
        enrich.update_metadata(
            make_unenriched_warehouse(spark, tmp_path, paths),
            service,
            DAY_2,
            calls_per_commit=10,
        )
    state = Warehouse(spark, tmp_path / "state")
    saved_paths = [
        subject for (subject,) in rows(state[schemas.PENDING_METADATA], "subject")
    ]
    assert len(saved_paths) == (20 if amid_calls else 30) and state[METADATA].isEmpty()

    enrich.update_metadata(state, extractor.service, DAY_2, calls_per_commit=10)
    assert [
        path for path in extractor.asked("path") if path in saved_paths
    ] == saved_paths
    assert rows(state[METADATA], "abs_filename") == [(path,) for path in paths[:-1]]
    assert rows(state[schemas.METADATA_RUNS]) == [(DAY_2, 30, 29, 1)]
    assert state[schemas.PENDING_METADATA].isEmpty()


def test_live_calls_are_recorded_for_failure_reports(spark, tmp_path, extractor):
    state = make_unenriched_warehouse(
        spark, tmp_path, ["cut off", "fine", "refused", "slow"]
    )
    for day in (DAY_2, DAY_3, DAY_4):
        enrich.update_metadata(state, extractor.service, day)
    replies = state[SERVICE_REPLIES]
    assert len(collect_as_dict(replies, "reply_id", "subject")) == 10
    assert collect_as_dict(persistent_failures(replies), "subject", "failures") == {
        "cut off": 3,
        "refused": 3,
        "slow": 3,
    }
    errors = collect_as_dict(
        replies.filter("elapsed_ms IS NULL").select("subject", "body").distinct(),
        "subject",
        "body",
    )
    assert errors == {
        "cut off": "call_failed: ConnectionResetError()",
        "slow": "timeout: TimeoutError()",
    }


def test_interrupted_refresh_reuses_saved_responses_and_folder_rename_makes_no_calls(
    spark, tmp_path, extractor
):
    def refresh(folder, day):
        listing = create_listing_df(
            spark, collection=[listed(f"/m/{folder}/{n}.jpg", day) for n in range(12)]
        )
        model = recorded_service(state[SERVICE_REPLIES], "caption")
        full_refresh(
            state,
            listing,
            extractor.service,
            model,
            day,
            SyncOptions(reuse_moves=True),
            calls_per_commit=6,
        )

    state = Warehouse(spark, write_library(tmp_path / "state", make_empty_library()))
    with stopped_after(2):
        refresh("old", DAY_2)
    saved_paths = [
        subject for (subject,) in rows(state[schemas.PENDING_METADATA], "subject")
    ]
    refresh("old", DAY_2)
    requested_paths = extractor.asked("path")
    assert (
        saved_paths
        and [path for path in requested_paths if path in saved_paths] == saved_paths
    )

    refresh("new", DAY_3)
    assert extractor.asked("path") == requested_paths
    assert collect_as_dict(state[METADATA], "abs_filename", "hash") == {
        f"/m/new/{n}.jpg": f"/M/OLD/{n}.JPG" for n in range(12)
    }


def test_outage_limits_calls_and_backlog_is_later_processed_in_few_jobs(
    spark, tmp_path, extractor
):
    state = make_unenriched_warehouse(
        spark, tmp_path, [f"file {n}" for n in range(600)]
    )
    outage = RecordingTransport(tmp_path / "outage", offline_outage)
    service = live_service(
        outage.transport,
        tasks=50,
        calls_per_task=2,
        policy=CallPolicy(pause=0, outage_calls=40),
    )
    enrich.update_metadata(state, service, DAY_2)
    requested = outage.asked("path")
    assert 30 < len(requested) <= 40 and rows(state[SERVICE_REPLIES], "subject") == [
        (path,) for path in requested
    ]
    assert rows(state[schemas.HALTED_RUNS]) == [
        (DAY_2, "metadata", 600 - len(set(requested)))
    ]
    assert METADATA not in state and state.folders(LOG) == [state.given_path(LOG)]

    tracker = spark.sparkContext.statusTracker()
    last_job_id = max(tracker.getJobIdsForGroup())
    enrich.update_metadata(state, extractor.service, DAY_3, calls_per_commit=5)
    assert max(tracker.getJobIdsForGroup()) - last_job_id < 600 / 5 / 3
    assert (state[METADATA].count(), state[schemas.HALTED_RUNS].count()) == (600, 1)


@pytest.mark.parametrize("library", ["sample", "blank"])
def test_enrichment_completes_after_services_recover(spark, request, library):
    location = request.getfixturevalue(library)
    subjects = enrich_through_outage(spark, location)
    assert_matches_sql(subjects.drop("outage_calls"), location, CALLS_AFTER_OUTAGE_SQL)
    assert all(
        0 < calls <= 100
        for _, calls in rows(subjects.groupBy("service").sum("outage_calls"))
    )


def test_refresh_can_skip_rejected_paths(spark, tmp_path, extractor):
    rejection = (1, "metadata", "/m/refused.jpg", None, DAY_1, 404, 1, None)
    state = Warehouse(
        spark,
        write_library(
            tmp_path / "state", make_empty_library() | {SERVICE_REPLIES: [rejection]}
        ),
    )
    listing = create_listing_df(
        spark,
        collection=[listed(f"/m/{name}.jpg", DAY_2) for name in ("new", "refused")],
    )
    model = recorded_service(state[SERVICE_REPLIES], "caption")
    full_refresh(
        state,
        listing,
        extractor.service,
        model,
        DAY_2,
        stages=Stages(skip_refused=True, marts=False),
    )
    assert extractor.asked("path") == ["/m/new.jpg"]


def test_upsert_updates_only_changed_rows_and_overwrites_with_nulls(spark, tmp_path):
    noncanonical_exif = '{ "b": 1.0, "a": "\\u00e9" }'
    stored = [
        ("same", "h", noncanonical_exif, b"picture"),
        ("loses preview", "h", None, b"picture"),
    ]
    library = {
        CATALOG: map(catalogued, ["same", "loses preview", "new"]),
        METADATA: stored,
    }
    state = Warehouse(
        spark,
        write_library(
            tmp_path, library | {LOG: [("same", DAY_1, None, None, "stale")]}
        ),
    )
    bodies = {
        "same": build_metadata_body("h", {"a": "é", "b": 1}),
        "loses preview": build_metadata_body("h", preview=None),
        "new": build_metadata_body("n", preview=b""),
        "not catalogued": build_metadata_body("x"),
    }
    reply_rows = [
        (n, "metadata", path, None, DAY_1, 200, 1, body)
        for n, (path, body) in enumerate(bodies.items())
    ]
    replies = create_df(spark, SERVICE_REPLIES, reply_rows)

    for actions in (["updated", "inserted", "unchanged"], ["unchanged"] * 3):
        result = enrich.merge_recorded_replies(state, replies, DAY_2)
        assert rows(result, "abs_filename", "action") == list(
            zip(["loses preview", "new", "same"], actions)
        )
        assert rows(state[METADATA]) == [
            ("loses preview", "h", None, None),
            ("new", "n", None, b""),
            stored[0],
        ]
        assert rows(state[LOG]) == [("same", DAY_1, DAY_2, None, "h")]


def test_invalid_replies_are_quarantined_once_with_their_bodies(spark, tmp_path):
    bodies = [build_metadata_body("h"), "<html>"]
    reply_rows = [
        (n, "metadata", "a", None, DAY_1, 200, 1, body) for n, body in enumerate(bodies)
    ]
    state = Warehouse(spark, tmp_path)
    for _ in range(2):
        enrich.validate_recorded_replies(
            state, create_df(spark, SERVICE_REPLIES, reply_rows * 2)
        )
    assert rows(state[schemas.UNUSABLE_REPLIES]) == [
        (1, "a", DAY_1, "bad_body", 200, "<html>")
    ]


def test_each_hash_is_captioned_once_across_restart(spark, tmp_path, model):
    state = make_uncaptioned_warehouse(spark, tmp_path)
    enrich.set_active_caption_conf(state, "small", "I see a", DAY_1)
    with stopped_after(1):
        enrich.update_captions(state, model.service, DAY_2)
    state = Warehouse(spark, state.location)
    for _ in range(2):
        enrich.update_captions(state, model.service, DAY_2)

    assert model.asked("model") == ["small"] * 3
    new_captions = [
        ("a", 8, "I see a cat again", DAY_2),
        ("c", 8, "I see a dog", DAY_2),
    ]
    assert rows(state[CAPTIONS]) == [*new_captions, ("e", 7, "", DAY_1)]
    assert rows(state[LOG].dropna(), "abs_filename", "caption_add_ts") == [
        ("a2", DAY_2),
        ("c1", DAY_2),
    ]
    assert rows(state[schemas.CAPTION_RUNS]) == [(DAY_2, 3, 2, 1)]
    assert rows(state[schemas.CAPTION_FAILURES]) == [
        (DAY_2, "b", "b1", 8, "http_error", 503, "busy")
    ]

    backfilled = enrich.backfill_caption_stamps(state).filter("backfilled")
    assert rows(backfilled, "abs_filename") == [("a1",), ("a3",), ("e1",)]
    assert enrich.backfill_caption_stamps(state).filter("backfilled").isEmpty()


def test_pending_responses_from_different_conf_are_discarded(spark, tmp_path, model):
    state = make_uncaptioned_warehouse(spark, tmp_path)
    enrich.set_active_caption_conf(state, "small", "wrong", DAY_1)
    with stopped_after(1):
        enrich.update_captions(state, model.service, DAY_2)
    enrich.set_active_caption_conf(state, "small", "right", DAY_2)
    enrich.update_captions(state, model.service, DAY_3)
    assert collect_as_dict(state[CAPTIONS], "hash", "caption") == {
        "a": "right cat again",
        "c": "right dog",
        "e": "",
    }


@pytest.mark.parametrize("selections", [[], [(DAY_1, 1), (DAY_2, 99)]])
def test_captioning_requires_valid_active_conf(spark, tmp_path, model, selections):
    write_library(
        tmp_path / "state",
        {schemas.CAPTION_CONF: [(1, "small", "")], schemas.CONF_SELECTION: selections},
    )
    with pytest.raises(enrich.NoCaptionConfError):
        enrich.update_captions(
            make_uncaptioned_warehouse(spark, tmp_path), model.service, DAY_3
        )
    assert model.asked("model") == []
    assert {path.suffix for path in (tmp_path / "state").iterdir()} == {".parquet"}


def test_selecting_existing_model_and_prompt_reuses_conf_id(spark, tmp_path):
    state = Warehouse(spark, tmp_path)
    for day, prompt in ((DAY_2, "first"), (DAY_3, "second"), (DAY_4, "first")):
        enrich.set_active_caption_conf(state, "small", prompt, day)
    assert rows(state[schemas.CONF_SELECTION]) == [(DAY_2, 1), (DAY_3, 2), (DAY_4, 1)]
    assert enrich.get_active_caption_conf(state) == CaptionConf(1, "small", "first")
