"""Disk writes for pairwise title and viewer reports must scale with the number of plays, not pairs."""

from tests.traffic import disk_bytes_per_play
from watchtally.models.embeddings import title_embeddings
from watchtally.operators.co_viewing import co_watched_titles
from watchtally.operators.lookalikes import similar_viewers


def test_co_watched_titles_does_not_replicate_history_per_title(spark, tmp_path):
    def build_report(plays):
        return co_watched_titles(plays, cells_per_block=50_000)

    assert (
        disk_bytes_per_play(
            spark, tmp_path, build_report, n_users=100, plays_each=400, n_titles=1_000
        )
        < 150
    )


def test_title_embeddings_does_not_write_partial_vectors_per_task(spark, tmp_path):
    assert (
        disk_bytes_per_play(
            spark,
            tmp_path,
            title_embeddings,
            n_users=500,
            plays_each=40,
            n_titles=2_000,
        )
        < 700
    )


def test_similar_viewers_prunes_false_candidates_before_exact_comparison(
    spark, tmp_path
):
    assert (
        disk_bytes_per_play(
            spark, tmp_path, similar_viewers, n_users=500, plays_each=80, n_titles=1_000
        )
        < 300
    )
