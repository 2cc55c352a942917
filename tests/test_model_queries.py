"""The model queries on a small shop whose right answers are known. All its data are made up."""

import io
import json
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from featurefuse import cli
from featurefuse.models import product
from featurefuse.models.forest import ForestSettings
from featurefuse.plans import features
from featurefuse.queries import files, models
from featurefuse.sources import schemas, tables
from tests.comparison import assert_rows_equal
from tests.media import make_noise_image, encode_png, make_sine_wave, encode_wav

# Member 1 buys cheap books, member 2 dear toys, and strangers nothing.
PITCHES = {"1": 200, "2": 900, "unauthorized": 2500}
MEMBER_SAMPLES = [(member, take) for member in PITCHES for take in range(5)]
PROFILES = [
    ("A1", "web", 10, 1.0, "glad"),
    ("A2", "app", 90, 5.0, "sad"),
    ("A3", *[None] * 4),
]
PURCHASES = [
    *[(1, number, 10 + number, "2024-01-01", "Books", 4.0) for number in range(10)],
    *[(2, number, 900 + number, "2024-01-01", "Toys", 4.0) for number in range(10, 21)],
    (2, 21, 900, "2024-01-01", None, 4.0),
]
RAW_CSV_FILES = {
    "raw/profiles/a.csv": "customer_id_new,engagement_score\nA7,10\nA8,90\n",
    "raw/transactions/a.csv": "customer_id_legacy,transaction_id,product_category\n"
    "7,1,Books\n8,2,Hats\n8,3,\n8,x,Toys\n",
}
ATTEMPTS = [
    (1, None, "1/new", "1/new", None),
    (1, None, "1/new", "1/new", None),
    (2, None, "2/new", "1/new", None),
    (3, None, "unauthorized/new", "2/new", None),
    (4, None, "1/short", "1/gap", None),
    (5, None, "2/new", "nowhere", 0.4),
]
EXPECTED_DECISIONS = [
    (1, 0.55, True, True, "1", "1", "authorized", "Books", False),
    (2, 0.55, True, True, "2", "1", "denied_voice", None, None),
    (3, 0.55, True, True, "unauthorized", None, "denied_face", None, None),
    (4, 0.55, False, False, None, None, "denied_face", None, None),
    (5, 0.4, True, False, "2", None, "denied_voice", None, None),
]


def make_face_image(member, take):
    """Stripes across, stripes down or a chequerboard, under a little noise."""
    y, x = np.mgrid[:24, :24] // 4
    pattern = {"1": y, "2": x, "unauthorized": x + y}[member] % 2
    return np.uint8(pattern[..., None] * 200 + make_noise_image(24, 24, take) // 16)


def make_voice_signal(member, take):
    return make_sine_wave(PITCHES[member] + 3 * take, 2500 + 50 * take)


def read_array(content):
    """Decode a file in NumPy's format, as a caller's decoder would."""
    return np.load(io.BytesIO(content))


def read_sound(content):
    return 8000, np.load(io.BytesIO(content))


@pytest.fixture(scope="module")
def shop(data_folder):
    photos = [
        (f"{m}/{n}.png", None, encode_png(make_face_image(m, n)))
        for m, n in MEMBER_SAMPLES
    ]
    recordings = [
        (f"{m}/{n}.wav", None, encode_wav(make_voice_signal(m, n) * 32768))
        for m, n in MEMBER_SAMPLES
    ]
    frames = [(f"{m}/new", 24, 24, make_face_image(m, 5).tobytes()) for m in PITCHES]
    clips = [(f"{m}/new", 8000, make_voice_signal(m, 5).tolist()) for m in PITCHES]
    return data_folder(
        social_profiles=PROFILES,
        customer_transactions=PURCHASES,
        csv_files=[(path, None, text) for path, text in RAW_CSV_FILES.items()],
        face_files=[
            *photos,
            ("ghost/junk.png", None, b"junk"),
            ("1/null.png", None, None),
        ],
        voice_files=[*recordings, ("ghost/junk.wav", None, b"junk")],
        face_captures=[*frames, ("1/short", 24, 24, b"abc")],
        voice_captures=[*clips, ("1/gap", 8000, [None])],
        auth_attempts=ATTEMPTS,
    )


@pytest.mark.parametrize("query", [models.train_face_model, models.train_voice_model])
def test_held_out_rows_are_recognised(spark, shop, query):
    right = query(spark, shop).filter("predicted = member_id AND p_true = confidence")
    assert_rows_equal(right.groupBy("split").count(), [("train", 48), ("test", 12)])


def test_held_out_files_are_recognised(spark, shop):
    right = models.identity_holdout_by_file(spark, shop).filter("predicted = member_id")
    expected = [
        (m, *side) for m in ("image", "audio") for side in [("train", 12), ("test", 3)]
    ]
    assert_rows_equal(right.groupBy("modality", "split").count(), expected)


def test_routed_models_recognise_held_out_rows(spark, shop):
    right = models.train_routed_models(spark, shop).filter(
        "predicted = member_id AND cluster = 0"
    )
    expected = [
        (m, *side) for m in ("image", "audio") for side in [("train", 48), ("test", 12)]
    ]
    assert_rows_equal(right.groupBy("modality", "split").count(), expected)


def test_every_setting_is_tried_on_every_recording(spark, shop):
    right = models.tune_voice_model(spark, shop).filter("predicted = member_id")
    expected = [(depth, bins, 60) for depth in (3, 30) for bins in (8, 64)]
    assert_rows_equal(right.groupBy("max_depth", "max_bins").count(), expected)
    assert right.filter("chosen").count() == 60


def test_held_out_purchases_are_predicted(spark, shop):
    right = models.train_product_model(spark, shop).filter("predicted = label")
    expected = [("Books", "train", 8), ("Books", "test", 2), ("Toys", "train", 8)]
    assert_rows_equal(
        right.groupBy("label", "split").count(), [*expected, ("Toys", "test", 3)]
    )


@pytest.mark.parametrize("query", [models.identify_faces, models.identify_voices])
def test_new_captures_are_identified(spark, shop, query):
    assert_rows_equal(
        query(spark, shop).drop("confidence"), [(f"{m}/new", m, m) for m in PITCHES]
    )


def test_new_clips_are_identified_alike_after_saving(spark, shop):
    scored = models.model_roundtrip(spark, shop).select(
        "source_path", "label_after", "same"
    )
    assert_rows_equal(scored, [(f"{member}/new", member, True) for member in PITCHES])


def test_training_all_models_counts_their_rows_and_labels(spark, shop):
    expected = [
        ("facial_recognition", 60, 3, 12, 1.0, 1.0),
        ("voice_verification", 60, 3, 12, 1.0, 1.0),
        ("product_recommendation", 21, 2, 5, 1.0, 1.0),
    ]
    assert_rows_equal(
        models.train_all(spark, shop).filter("loss < 0.5").drop("loss"), expected
    )


def test_members_without_purchases_get_the_first_row_s_product(spark, shop):
    expected = [("1", 0, False, "Books"), ("2", 10, False, "Toys")]
    expected += [
        (member, 0, True, "Books") for member in ("3", "ghost", "unauthorized")
    ]
    assert_rows_equal(
        models.recommend_product(spark, shop).drop("confidence"), expected
    )


@pytest.mark.parametrize("query", [models.score_attempts])
def test_a_product_is_released_only_when_face_and_voice_agree(spark, shop, query):
    assert_rows_equal(
        query(spark, shop).drop("face_confidence", "voice_confidence"),
        EXPECTED_DECISIONS,
    )


def test_a_rehearsal_admits_own_voices_only(spark, shop):
    trials = models.signin_rehearsal(spark, shop)
    admitted = trials.filter("decision = 'authorized'").groupBy(
        "trial", "face_member", "product"
    )
    assert_rows_equal(
        admitted.count(), [("own", "1", "Books", 5), ("own", "2", "Toys", 5)]
    )
    assert_rows_equal(trials.groupBy("face_readable").count(), [(True, 30), (False, 4)])


def test_new_purchases_are_scored_whatever_their_label(spark, shop):
    scored = models.score_new_purchases(spark, shop).filter(
        "confidence BETWEEN 0.5 AND 1"
    )
    found = scored.selectExpr("transaction_id", "member_id", "label", "p_true > 0")
    assert_rows_equal(
        found, [(1, "7", "Books", True), (2, "8", "Hats", False), (3, "8", None, None)]
    )


def test_each_of_many_equally_rare_categories_is_learned_from(spark, shop):
    merged = spark.range(1800).selectExpr(
        "'1' AS member_id", "string(id % 300) AS town"
    )
    photos, recordings = files.load_corpora(spark, shop)
    model, _ = product.ProductModel.fit(
        merged.selectExpr("*", "left(town, 1) AS product"),
        features.image_features(photos),
        features.audio_features(recordings),
        settings=ForestSettings(trees=2, max_depth=2),
    )
    assert model.forest.groves[0].numFeatures == len(model.preparation.medians) + 300


def test_a_caller_s_formats_and_names_reach_building_and_scoring(
    spark, table, tmp_path
):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    for member, take in MEMBER_SAMPLES:
        for name, make in (
            ("photos/{}/{}.png", make_face_image),
            ("sounds/{}/{}.mp3", make_voice_signal),
        ):
            path = tmp_path / name.format(member, take)
            path.parent.mkdir(parents=True, exist_ok=True)
            with path.open("wb") as file:
                np.save(file, make(member, take))
    (tmp_path / "profiles.csv").write_text("user_id,member_id\n5,1\n6,2\n")
    bought = "8,1,17/03/2024,Books\n9,2,17/11/2024,Toys\n" * 8
    (tmp_path / "purchases.csv").write_text(f"user_id,member_id,date,bought\n{bought}")
    attempt = (1, None, "photos/2/0.png", "sounds/2/1.mp3", None)
    tables.write_table(
        table(schemas.ATTEMPTS_SCHEMA, [attempt]), str(tmp_path / "attempts")
    )

    raw = "--profiles=~/profiles.csv --purchases=~/purchases.csv --key=member_id --target=bought"
    raw += " --date-format=dd/MM/yyyy"
    decoders = (
        f"--image-decoder={__name__}:read_array --audio-decoder={__name__}:read_sound"
    )
    forests = "--max-depth=3 --max-bins=4 --members-per-cluster=2"
    for command in (
        f"build {raw} {decoders} --photos=~/photos --recordings=~/sounds {forests}",
        f"score {decoders} --attempts=~/attempts --frames=~/photos --clips=~/sounds --out=~/out",
        f"score-purchases {raw} --out=~/new",
    ):
        assert (
            cli.main(
                f"{command} --workspace=~/shop".replace("~", str(tmp_path)).split()
            )
            == 0
        )
    decided = spark.read.parquet(str(tmp_path / "out"))
    assert_rows_equal(decided.select("decision", "product"), [("authorized", "Toys")])
    predicted = spark.read.parquet(str(tmp_path / "new")).select(
        "date_month", "predicted"
    )
    assert_rows_equal(predicted.distinct(), [(3.0, "Books"), (11.0, "Toys")])
    assert (
        json.loads((tmp_path / "new_metrics.json").read_text())[product.MODEL_NAME][
            "accuracy"
        ]
        == 1
    )
