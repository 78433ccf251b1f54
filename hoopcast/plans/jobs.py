"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the stored Parquet tables it needs from ``folder``, runs one
plan with its default parameters and returns the result DataFrame.  These are
the entry points a scheduler or notebook calls; the operators they compose
live in ``hoopcast.operators``, ``hoopcast.models`` and ``hoopcast.plans``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast import schemas
from hoopcast.functions.columns import path_folder, season_from_folder
from hoopcast.models import bayes as BR
from hoopcast.models import forest as RF
from hoopcast.models import kernel as KS
from hoopcast.models import store as MS
from hoopcast.models.calibration import brier_scores, calibrated
from hoopcast.models.logistic import fit_logistic as _fit_logistic
from hoopcast.operators import box as BX
from hoopcast.operators import crawl as CR
from hoopcast.operators import form as FM
from hoopcast.operators import games as G
from hoopcast.operators import matrix as M
from hoopcast.operators import pages as PG
from hoopcast.operators import quality as QA
from hoopcast.operators import ratings as RT
from hoopcast.operators import rosters as RS
from hoopcast.operators import season_totals as TT
from hoopcast.operators.features import MATCHUP_COLUMNS, feature_columns_of
from hoopcast.operators.features import per_game_features as _per_game_features
from hoopcast.operators.features import matchup_vectors as _matchup_vectors
from hoopcast.plans import audit as AU
from hoopcast.plans import forecast as FC
from hoopcast.plans import incremental as IC
from hoopcast.plans import modeling as MD
from hoopcast.plans import store as ST
from hoopcast.sources.archives import read_archives, write_archives
from hoopcast.sources.exports import read_exports
from hoopcast.sources.html import page_rows
from hoopcast.sources.tables import (
    append_documents, load_games, load_player_averages, load_team_totals, read_table, replace_table, write_extract_csv,
)
from hoopcast.storage import store_dir, written
from hoopcast.streaming import box_stream as BS
from hoopcast.streaming import form_stream as FS
from hoopcast.streaming import schedule_stream as SS
from hoopcast.streaming.logs import table_files

# The season whose tournament field is forecast, and the last backtest fold.
FORECAST_SEASON = 2016


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ---------------------------------------------------------------- games

def label_games(spark: SparkSession, folder: str) -> DataFrame:
    """Every game row with ``label`` = 1 when the listing school won."""
    return G.label_games(_t(spark, folder, "games"))


def training_games(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON,
                   seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """Labelled rows a model trains on with ``test_season``'s tournament held out."""
    return G.training_games(_t(spark, folder, "games"), test_season, seasons)


def tournament_games(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """Labelled national-tournament rows of ``seasons``."""
    return G.tournament_games(_t(spark, folder, "games"), seasons)


def dedupe_mirrored_games(spark: SparkSession, folder: str) -> DataFrame:
    """One row per mirrored game pair; unpaired rows kept."""
    return G.dedupe_mirrored_games(_t(spark, folder, "games"))


def mirror_check(spark: SparkSession, folder: str,
                 placeholder: str = schemas.PLACEHOLDER_OPPONENT) -> DataFrame:
    """Game rows whose mirror from the opponent's schedule is missing or disagrees."""
    return G.mirror_check(_t(spark, folder, "games"), placeholder)


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Won-lost records per season, school and game type."""
    return G.team_season_records(_t(spark, folder, "games"))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Head-to-head results for every pair of schools that met."""
    return G.head_to_head(_t(spark, folder, "games"))


def tournament_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Each national tournament game once, with winner and margin."""
    return G.tournament_outcomes(_t(spark, folder, "games"))


# ---------------------------------------------------------------- features and models

def per_game_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per-game team rates from season totals, truncating like integer division."""
    return _per_game_features(_t(spark, folder, "team_totals"))


def matchup_vectors(spark: SparkSession, folder: str, centroids=None) -> DataFrame:
    """Each labelled game row's feature vector (rosters appended with centroids)."""
    profiles = None
    if centroids is not None:
        profiles = RS.roster_profiles(_t(spark, folder, "player_averages"), centroids)
    rows = _matchup_vectors(_t(spark, folder, "games"), _t(spark, folder, "team_totals"), profiles)
    return rows.select(*MATCHUP_COLUMNS, "features", "swapped")


def _weights(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON, c: float = 1.0,
             seasons=schemas.DEFAULT_SEASONS):
    train = MD.training_rows(_t(spark, folder, "games"), _t(spark, folder, "team_totals"), test_season, seasons)
    return _fit_logistic(train, c=c)


def fit_logistic(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON,
                 c: float = 1.0) -> DataFrame:
    """Weights of the default win model for one fold: (idx, weight), -1 the intercept."""
    return _weights(spark, folder, test_season, c).to_frame(spark)


def one_way_predictions(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON,
                        weights=None) -> DataFrame:
    """One-sided predictions of a fold's training rows."""
    weights = weights or _weights(spark, folder, test_season)
    rows = MD.training_rows(_t(spark, folder, "games"), _t(spark, folder, "team_totals"), test_season)
    return MD.one_way_predictions(rows, weights)


def win_probability(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS,
                    weights=None) -> DataFrame:
    """Chance that side 1 wins each game row of ``seasons``."""
    weights = weights or _weights(spark, folder)
    games = _t(spark, folder, "games").filter(F.col("season").isin(list(seasons)))
    rows = _matchup_vectors(games, _t(spark, folder, "team_totals"))
    return MD.win_probability(rows, weights)


def symmetric_predictions(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON,
                          weights=None) -> DataFrame:
    """Orientation-free predictions of a season's tournament games."""
    weights = weights or _weights(spark, folder, test_season)
    rows = MD.test_rows(_t(spark, folder, "games"), _t(spark, folder, "team_totals"), test_season)
    return MD.symmetric_predictions(rows, weights)


def backtest_logistic(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """Season-by-season backtest of the default model, rosters off."""
    return MD.backtest(spark, _t(spark, folder, "games"), _t(spark, folder, "team_totals"), seasons)


def mean_fold_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean held-out tournament accuracy over the backtest seasons."""
    return MD.mean_fold_accuracy(backtest_logistic(spark, folder))


# ---------------------------------------------------------------- forecast

def _forecast(spark: SparkSession, folder: str, season: int = FORECAST_SEASON) -> DataFrame:
    weights = _weights(spark, folder, season)
    field = FC.field_features(_t(spark, folder, "tournament_field"), _t(spark, folder, "team_totals"), season)
    return FC.forecast_matrix(FC.field_pairs(field), weights)


def field_pairs(spark: SparkSession, folder: str, season: int = FORECAST_SEASON, centroids=None) -> DataFrame:
    """Every ordered pairing of the tournament field with both teams' vectors (rosters appended with centroids)."""
    profiles = None if centroids is None else RS.roster_profiles(_t(spark, folder, "player_averages"), centroids)
    field = FC.field_features(_t(spark, folder, "tournament_field"), _t(spark, folder, "team_totals"), season, profiles)
    return FC.field_pairs(field)


def forecast_matrix(spark: SparkSession, folder: str, season: int = FORECAST_SEASON,
                    out_dir: str | None = None) -> DataFrame:
    """Consistent win-probability matrix of the field, with both exports written."""
    out_dir = out_dir or store_dir(spark, "forecast", folder)
    matrix = _forecast(spark, folder, season)
    matrix.write.mode("overwrite").parquet(f"{out_dir}/matrix")
    stored = spark.read.parquet(f"{out_dir}/matrix")
    FC.export_forecast(stored, f"{out_dir}/ranking.txt", f"{out_dir}/matrix.tsv")
    return stored


def forecast_ranking(spark: SparkSession, folder: str, season: int = FORECAST_SEASON) -> DataFrame:
    """Field teams ranked by mean forecast win probability."""
    return M.rank_teams(_forecast(spark, folder, season))


def _standin_raw(spark: SparkSession, folder: str, season: int = FORECAST_SEASON) -> DataFrame:
    """Raw pairwise chances from scoring strength alone: a_i / (a_i + b_j).

    a is the team's best points per game and b its opponents' lowest, so the
    matrix steps can run and be checked without a fitted model.
    """
    field = _t(spark, folder, "tournament_field").filter(F.col("season") == season).select("position", "id")
    totals = _t(spark, folder, "team_totals").filter(F.col("season") == season).groupBy("id").agg(
        F.max("ptsg").alias("a"), F.min("opp_ptsg").alias("b"))
    teams = field.join(totals, "id", "left")
    left = teams.select(F.col("position").alias("pos1"), F.col("id").alias("id1"), "a")
    right = teams.select(F.col("position").alias("pos2"), F.col("id").alias("id2"), "b")
    return left.crossJoin(right).select(
        "pos1", "pos2", "id1", "id2", (F.col("a") / (F.col("a") + F.col("b"))).alias("raw"))


def symmetrize_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Consistent matrix from the points-per-game stand-in probabilities."""
    return M.symmetrize_matrix(_standin_raw(spark, folder))


def rank_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Field ranked by mean stand-in win probability, field order on ties."""
    return M.rank_teams(symmetrize_matrix(spark, folder))


def reorder_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in matrix cells permuted into rank order on both axes."""
    matrix = symmetrize_matrix(spark, folder)
    return M.reorder_matrix(matrix, M.rank_teams(matrix)).select("row_index", "col_index", "val")


def slice_matrix(spark: SparkSession, folder: str, r0: int = 0, r1: int = 7, c0: int = 0,
                 c1: int = 7) -> DataFrame:
    """Stand-in matrix cells inside a rectangle of rank indexes."""
    return M.slice_matrix(reorder_matrix(spark, folder), r0, r1, c0, c1)


def matrix_cells_display(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in matrix cells with ids, probability band and hover caption."""
    matrix = symmetrize_matrix(spark, folder)
    return M.matrix_cells_display(M.reorder_matrix(matrix, M.rank_teams(matrix)))


def export_roundtrip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the ranking line and matrix file, then read both back as numbers."""
    out_dir = out_dir or store_dir(spark, "exports", folder)
    matrix = symmetrize_matrix(spark, folder)
    matrix.write.mode("overwrite").parquet(f"{out_dir}/matrix")
    FC.export_forecast(spark.read.parquet(f"{out_dir}/matrix"), f"{out_dir}/ranking.txt", f"{out_dir}/matrix.tsv")
    return read_exports(spark, f"{out_dir}/ranking.txt", f"{out_dir}/matrix.tsv")


# ---------------------------------------------------------------- box documents and form

def box_document_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Season, date and home school of each stored box document, checked for consistency."""
    return BX.box_document_keys(_t(spark, folder, "box_documents"))


def box_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each school's game totals from stored box documents; rejects written with reasons."""
    out_dir = out_dir or store_dir(spark, "box_totals", folder)
    parsed = BX.parse_box_documents(_t(spark, folder, "box_documents"))
    parsed.write.mode("overwrite").parquet(f"{out_dir}/parsed")
    stored = spark.read.parquet(f"{out_dir}/parsed")
    BX.box_rejects(stored).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return BX.box_totals_from_parsed(stored)


def _game_stats(spark: SparkSession, folder: str) -> DataFrame:
    return BX.attach_game_type(BX.box_totals(_t(spark, folder, "box_documents")), _t(spark, folder, "games"))


def game_stats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-game statistics table, written partitioned by season (replacing earlier output)."""
    out_dir = out_dir or store_dir(spark, "game_stats", folder)
    return replace_table(_game_stats(spark, folder), f"{out_dir}/game_stats").select(*BX.GAME_STATS_COLUMNS)


def recent_form(spark: SparkSession, folder: str, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """Recent form over the last ``n`` earlier regular games, one stored table per n."""
    out_dir = out_dir or store_dir(spark, "recent_form", folder)
    form = FM.recent_form(_game_stats(spark, folder), n)
    return replace_table(form, f"{out_dir}/recent_form_n{n}").select(*FM.FORM_COLUMNS)


def matchup_recent_form(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Game rows with both teams' recent form on the game date."""
    form = FM.recent_form(_game_stats(spark, folder), n)
    return FM.matchup_recent_form(_t(spark, folder, "games"), form)


def box_archives(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stored box documents packed into one archive per season folder, as read back from the archives."""
    out_dir = out_dir or store_dir(spark, "box_archives", folder)
    write_archives(_t(spark, folder, "box_documents"), out_dir)
    return read_archives(spark, out_dir)


def box_score_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Box totals whose points disagree with every scheduled score that day."""
    return BX.box_score_mismatches(BX.box_totals(_t(spark, folder, "box_documents")), _t(spark, folder, "games"))


def late_box_documents(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Box documents stored more than ``days`` after their game."""
    return BX.late_box_documents(_t(spark, folder, "box_documents"), days)


def backtest_recent_form(spark: SparkSession, folder: str, n: int = 5,
                         seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """Backtest with both teams' recent form added to the season features (132 wide)."""
    form = FM.recent_form(_game_stats(spark, folder), n)
    return MD.backtest(spark, _t(spark, folder, "games"), _t(spark, folder, "team_totals"), seasons, form=form)


# ---------------------------------------------------------------- rosters, quality, correlations

def _centroids(spark: SparkSession, folder: str, k: int = 4, seed: int = 32):
    return RS.fit_player_clusters(_t(spark, folder, "player_averages"), k=k, seed=seed)


def player_clusters(spark: SparkSession, folder: str, k: int = 4, seed: int = 32) -> DataFrame:
    """k-means clusters of all players by their 20 unscaled per-game averages."""
    return RS.player_clusters(spark, _t(spark, folder, "player_averages"), _centroids(spark, folder, k, seed))


def roster_profiles(spark: SparkSession, folder: str, centroids=None) -> DataFrame:
    """Each school's season roster as shares of players per centroid (fitted when not given)."""
    centroids = centroids or _centroids(spark, folder)
    return RS.roster_profiles(_t(spark, folder, "player_averages"), centroids)


def roster_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Game sides whose school has no roster that season."""
    return RS.roster_misses(_t(spark, folder, "games"), _t(spark, folder, "player_averages"))


def player_school_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Player ids listed at more than one school in a season."""
    return RS.player_school_conflicts(_t(spark, folder, "player_averages"))


def backtest_with_rosters(spark: SparkSession, folder: str, k: int = 4,
                          seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """Backtest with k-cluster roster profiles appended to each side (96 wide for k = 4)."""
    profiles = RS.roster_profiles(_t(spark, folder, "player_averages"), _centroids(spark, folder, k))
    return MD.backtest(spark, _t(spark, folder, "games"), _t(spark, folder, "team_totals"), seasons,
                       profiles=profiles)


def team_totals_quarantine(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine of unusable team-totals rows; clean and quarantined tables written."""
    out_dir = out_dir or store_dir(spark, "team_totals_quality", folder)
    classified = QA.classify_team_totals(_t(spark, folder, "team_totals"))
    classified.write.mode("overwrite").parquet(f"{out_dir}/classified")
    stored = spark.read.parquet(f"{out_dir}/classified")
    replace_table(QA.clean_team_totals(stored), f"{out_dir}/team_totals_clean")
    quarantine = QA.team_totals_quarantine(stored)
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/team_totals_quarantine")
    return spark.read.parquet(f"{out_dir}/team_totals_quarantine")


def field_coverage(spark: SparkSession, folder: str, season: int = FORECAST_SEASON) -> DataFrame:
    """Whether each field team has the features and roster a forecast needs."""
    return QA.field_coverage(_t(spark, folder, "tournament_field"), _t(spark, folder, "team_totals"),
                             _t(spark, folder, "player_averages"), season)


def score_correlations(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """Pearson correlation of each per-game team feature with the listing school's points."""
    feats = _per_game_features(_t(spark, folder, "team_totals"))
    return QA.score_correlations(_t(spark, folder, "games"), feats, seasons)


def screen_features(spark: SparkSession, folder: str, threshold: float = 0.2) -> DataFrame:
    """Features whose correlation with points exceeds ``threshold``, strongest first."""
    return QA.screen_features(score_correlations(spark, folder), threshold)


def store_extract_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store games, team totals and player averages partitioned by season; rows per season."""
    out_dir = out_dir or store_dir(spark, "extracts", folder)
    sources = {name: _t(spark, folder, name) for name in ST.EXTRACTS}
    return ST.store_extract_tables(spark, sources, out_dir)


# ---------------------------------------------------------------- web pages

def latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The latest fetch of every page URL, with its fetch count."""
    return PG.latest_pages(_t(spark, folder, "web_pages"))


def page_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Season spelled by the digits of every stored page's URL path."""
    return PG.page_seasons(_t(spark, folder, "web_pages"))


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every link of the latest fetch of each page, absolute and typed."""
    return PG.page_links(_t(spark, folder, "web_pages"))


def school_links(spark: SparkSession, folder: str, begin: int | None = None, end: int | None = None) -> DataFrame:
    """Schools of each season from the season index pages, with their page URLs."""
    return PG.school_links(_t(spark, folder, "web_pages"), begin, end)


def schedule_games(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Game rows from schedule pages; games table and reject list written."""
    out_dir = out_dir or store_dir(spark, "schedule_games", folder)
    rows = PG._schedule_rows(_t(spark, folder, "web_pages"))
    rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    stored = spark.read.parquet(f"{out_dir}/rows")
    games = replace_table(stored.filter(F.col("reason").isNull()).select(*schemas.GAME_COLUMNS), f"{out_dir}/games")
    stored.filter(F.col("reason").isNotNull()).select("url", "r_ord", "reason").write.mode("overwrite").parquet(
        f"{out_dir}/rejects")
    return games.select(*schemas.GAME_COLUMNS)


def _stored_rows(spark: SparkSession, pages: DataFrame, path: str, table: str | None = None) -> DataFrame:
    """Rows of the tables of ``pages`` (only those with the id ``table`` if given), parsed once and stored at ``path``."""
    rows = page_rows(pages.select("url", "fetched_at", "html"))
    rows = rows.where(F.col("t_id") == table) if table else rows
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def page_team_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Conference team totals from school pages; pages without 48 values listed as rejects."""
    out_dir = out_dir or store_dir(spark, "page_team_totals", folder)
    pages = PG.pages_of_kind(_t(spark, folder, "web_pages"), "school")
    totals, rejects = PG.team_totals_from(_stored_rows(spark, pages, f"{out_dir}/page_rows", "team_stats_conf"))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return totals


def page_player_averages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per-game player averages from school pages; unreadable rows listed as rejects."""
    out_dir = out_dir or store_dir(spark, "page_player_averages", folder)
    pages = PG.pages_of_kind(_t(spark, folder, "web_pages"), "school")
    players, rejects = PG.player_averages_from(_stored_rows(spark, pages, f"{out_dir}/page_rows", "per_game_conf"))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return players


def box_links(spark: SparkSession, folder: str) -> DataFrame:
    """Finished box-score links from daily index pages, with season and game id."""
    return PG.box_links(_t(spark, folder, "web_pages"))


def next_index_pages(spark: SparkSession, folder: str, end: int = 2017) -> DataFrame:
    """The next daily index page to read after each index page."""
    return PG.next_index_pages(_t(spark, folder, "web_pages"), end)


def crawl_order(spark: SparkSession, folder: str, end: int = 2017) -> DataFrame:
    """Every daily index page in the order of the crawl, and where the chain of pages breaks off."""
    return CR.crawl_order(_t(spark, folder, "web_pages"), end)


def pages_to_fetch(spark: SparkSession, folder: str, end: int = 2017) -> DataFrame:
    """Every page a resumed crawl still has to fetch, with its kind and season."""
    tables = (_t(spark, folder, name) for name in ("web_pages", "games", "team_totals", "player_averages", "box_documents"))
    return CR.pages_to_fetch(*tables, end)


def page_box_rows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows per school from box-score pages; pages without two school tables rejected."""
    out_dir = out_dir or store_dir(spark, "page_box_rows", folder)
    box = PG.latest_box_pages(_t(spark, folder, "web_pages"))
    rows, rejects = PG.box_rows_from(_stored_rows(spark, box, f"{out_dir}/page_rows"), box.select("url", "game_id"))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return rows.drop("fetched_at")


def page_box_documents(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Box-score pages rendered as stored documents, appended to a document store."""
    store = store or f"{store_dir(spark, "box_store", folder)}/box_documents"
    records = written(page_rows(PG.latest_box_pages(_t(spark, folder, "web_pages")), every_page=True), "box_page_rows")
    rows, _ = PG.box_rows_from(records, PG.latest_games(records))
    docs = written(PG.page_box_documents(rows), "page_box_documents")
    append_documents(spark, docs, store)
    return docs.select("path", "text")


def pending_box_links(spark: SparkSession, folder: str) -> DataFrame:
    """Box-score links with no stored document yet."""
    return PG.pending_box_links(PG.box_links(_t(spark, folder, "web_pages")), _t(spark, folder, "box_documents"))


def extract_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows per source page or document, by reason."""
    return AU.extract_audit(_t(spark, folder, "web_pages"), _t(spark, folder, "box_documents"),
                            work_dir=store_dir(spark, "extract_audit", folder))


# ---------------------------------------------------------------- streams and incremental merges

def box_stream_totals(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Box documents read as a stream; current totals of every school game."""
    state = state or store_dir(spark, "box_stream", folder)
    BS.run_box_stream(spark, table_files(folder, "box_documents"), state)
    BS.stream_box_rejects(spark, state).write.mode("overwrite").parquet(f"{state}/rejects")
    return BS.stream_box_totals(spark, state)


def schedule_stream_games(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Schedule pages read as a stream; games of each page's latest fetch."""
    state = state or store_dir(spark, "schedule_stream", folder)
    SS.run_schedule_stream(spark, table_files(folder, "web_pages"), state)
    SS.stream_schedule_rejects(spark, state).write.mode("overwrite").parquet(f"{state}/rejects")
    return SS.stream_schedule_games(spark, state)


def recent_form_stream(spark: SparkSession, folder: str, n: int = 5, state: str | None = None) -> DataFrame:
    """Recent form kept current over a stream of box documents; the same rows as ``recent_form``."""
    state = state or f"{store_dir(spark, 'form_stream', folder)}/n{n}"
    FS.run_form_stream(spark, table_files(folder, "box_documents"), _t(spark, folder, "games"), state, n)
    return FS.stream_form(spark, state)


# Documents stored up to this time form the first build of the incremental table.
INCREMENTAL_CUTOFF = "2014-01-01 00:00:00"


def game_stats_incremental(spark: SparkSession, folder: str, cutoff: str = INCREMENTAL_CUTOFF,
                           store: str | None = None) -> DataFrame:
    """Per-game statistics built up to ``cutoff``, then merged with later documents."""
    store = store or store_dir(spark, "game_stats_store", folder)
    docs = _t(spark, folder, "box_documents")
    games = _t(spark, folder, "games")
    at = F.to_timestamp(F.lit(cutoff))
    IC.build_game_stats(spark, docs.filter(F.col("stored_at") <= at), games, store)
    IC.merge_game_stats(spark, docs.filter(F.col("stored_at") > at), games, store)
    return IC.read_game_stats(spark, store)


# ---------------------------------------------------------------- other models

def _fold_rows(spark: SparkSession, folder: str, test_season: int):
    return MD.training_rows(_t(spark, folder, "games"), _t(spark, folder, "team_totals"), test_season)


def fit_random_forest(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON) -> DataFrame:
    """Random forest of 10 Gini trees for one fold; its feature importances."""
    model = RF.fit_random_forest(_fold_rows(spark, folder, test_season))
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(model.importances)], "idx int, importance double")


def fit_rbf_svm(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON,
                gamma: float | None = None) -> DataFrame:
    """Approximate radial-kernel SVM for one fold; weights of its random features (-1 intercept)."""
    model = KS.fit_rbf_svm(_fold_rows(spark, folder, test_season), gamma=gamma)
    rows = [(-1, float(model.intercept))] + [(i, float(v)) for i, v in enumerate(model.coef)]
    return spark.createDataFrame(rows, "idx int, weight double")


def fit_bayesian_ridge(spark: SparkSession, folder: str, test_season: int = FORECAST_SEASON) -> DataFrame:
    """Bayesian ridge regression of the label for one fold: (idx, weight), -1 the intercept."""
    return BR.fit_bayesian_ridge(_fold_rows(spark, folder, test_season)).to_frame(spark)


def model_store(spark: SparkSession, folder: str, name: str = "logistic_regression",
                store: str | None = None, retrain: bool = False,
                test_season: int = FORECAST_SEASON) -> DataFrame:
    """Load the named model from the store, or fit and save it; its weights and the action taken.

    A saved model is loaded only if it was fitted on the same training rows:
    another fold or changed games are fitted anew.
    The weights of a forest are its feature importances, those of the SVM
    belong to its random features; idx -1 is the intercept.
    """
    store = store or store_dir(spark, "models", folder)
    fits = {
        "logistic_regression": _fit_logistic,
        "bayesian_ridge": BR.fit_bayesian_ridge,
        "random_forest": RF.fit_random_forest,
        "rbf_svm": KS.fit_rbf_svm,
    }
    if name not in fits:
        raise ValueError(f"unknown model {name!r}; choose from {sorted(fits)}")
    rows = _fold_rows(spark, folder, test_season).select("features", "label").persist()
    try:
        mark = MS.fingerprint(rows, test_season=test_season)
        model, action = MS.load_or_fit(spark, name, store, lambda: fits[name](rows), retrain, mark)
    finally:
        rows.unpersist()
    return MS.weight_table(spark, model).select(F.lit(name).alias("model"), F.lit(action).alias("action"), "idx", "weight")


# ---------------------------------------------------------------- added jobs

def backtest_models(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """The season-by-season backtest for every kind of win model, one row per (model, season)."""
    from hoopcast.plans.scorers import FITS
    games, totals = _t(spark, folder, "games"), _t(spark, folder, "team_totals")
    parts = [MD.backtest(spark, games, totals, seasons, model=kind).select(F.lit(kind).alias("model"), "*")
             for kind in FITS]
    return reduce(DataFrame.unionByName, parts)


def forecast_with_rosters(spark: SparkSession, folder: str, season: int = FORECAST_SEASON, k: int = 4) -> DataFrame:
    """Forecast matrix with k-cluster roster profiles appended to each team (96 wide for k = 4)."""
    profiles = RS.roster_profiles(_t(spark, folder, "player_averages"), _centroids(spark, folder, k))
    train = MD.training_rows(_t(spark, folder, "games"), _t(spark, folder, "team_totals"), season,
                             profiles=profiles)
    weights = _fit_logistic(train)
    field = FC.field_features(_t(spark, folder, "tournament_field"), _t(spark, folder, "team_totals"), season,
                              profiles=profiles)
    return FC.forecast_matrix(FC.field_pairs(field), weights)


def player_game_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row of statistics per player and game; unreadable player lines listed as rejects."""
    out_dir = out_dir or store_dir(spark, "player_game_log", folder)
    BX.player_lines(_t(spark, folder, "box_documents")).write.mode("overwrite").parquet(f"{out_dir}/lines")
    lines = spark.read.parquet(f"{out_dir}/lines")
    lines.filter(F.col("reason").isNotNull()).select("path", "side", "line", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejects")
    return BX.player_game_log(lines)


def bracket_odds(spark: SparkSession, folder: str) -> DataFrame:
    """Each field team's chance of winning through every round of the tournament, up to the title."""
    return M.bracket_odds(forecast_matrix(spark, folder))


def bracket_picks(spark: SparkSession, folder: str) -> DataFrame:
    """A winner for every game of the tournament, so that the most picks can be expected to be right."""
    return M.bracket_picks(bracket_odds(spark, folder))


def matchup_reasons(spark: SparkSession, folder: str, season: int = FORECAST_SEASON) -> DataFrame:
    """How much each team feature speaks for one side or the other in every pairing of the field."""
    field = FC.field_features(_t(spark, folder, "tournament_field"), _t(spark, folder, "team_totals"), season)
    return FC.matchup_reasons(field, _weights(spark, folder, season), feature_columns_of())


def player_season_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Every player's averages per season over all stored box scores, conference games or not."""
    return TT.player_season_averages(player_game_log(spark, folder))


def team_totals_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each school's season totals, and its opponents', as they stood before every game day."""
    return TT.team_totals_to_date(_t(spark, folder, "box_documents"))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every school's rating in each season, from margins adjusted for its opponents."""
    return RT.team_ratings(_t(spark, folder, "games"))


def forecast_calibration(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS) -> DataFrame:
    """Whether held-out tournament games are won as often as forecast, band by band."""
    return MD.forecast_calibration(_t(spark, folder, "games"), _t(spark, folder, "team_totals"), seasons)


CALIBRATED_MODELS = {"svm_model_rbf": "rbf_svm", "bayesian_ridge": "bayesian_ridge"}


def calibrated_chances(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS, out_dir: str | None = None) -> DataFrame:
    """Chances of winning held-out tournament games from the raw scores of two models that give none.

    The Brier scores before and after calibration are written to ``brier_scores``.
    """
    out_dir = out_dir or store_dir(spark, "calibrated_chances", folder)
    games, totals = _t(spark, folder, "games"), _t(spark, folder, "team_totals")
    scored = written(reduce(DataFrame.unionByName, [MD.held_out_scores(games, totals, kind, name, seasons) for name, kind in CALIBRATED_MODELS.items()]), "scores")
    chances = written(calibrated(scored), "chances")
    brier_scores(chances).write.mode("overwrite").parquet(f"{out_dir}/brier_scores")
    return chances.select("model", "season", "date", "id1", "id2", "label", "score", "p")


def calibration_gain(spark: SparkSession, folder: str, seasons=schemas.DEFAULT_SEASONS, out_dir: str | None = None) -> DataFrame:
    """The Brier score of each calibrated model over all held-out games, before and after."""
    out_dir = out_dir or store_dir(spark, "calibrated_chances", folder)
    calibrated_chances(spark, folder, seasons, out_dir)
    return spark.read.parquet(f"{out_dir}/brier_scores")


def crawled_season_forecast(spark: SparkSession, folder: str, season: int = 2017) -> DataFrame:
    """Predict the tournament games of a newly crawled season, with that season's other games in training.

    The season's stored rows, if any, give way to those of its pages.  Pages and
    rows that cannot be read are listed by the two jobs that read them.
    """
    crawled = {"games": schedule_games(spark, folder), "team_totals": page_team_totals(spark, folder)}
    games, totals = (
        _t(spark, folder, name).filter(F.col("season") != season).unionByName(rows.filter(F.col("season") == season))
        for name, rows in crawled.items()
    )
    weights = _fit_logistic(MD.training_rows(games, totals, season, [*schemas.DEFAULT_SEASONS, season]))
    return MD.symmetric_predictions(MD.test_rows(games, totals, season), weights)


def crawled_season_form(spark: SparkSession, folder: str, season: int = 2017, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """Form before each game of a newly crawled season, from its stored and its newly fetched box scores.

    Box pages are added to the stored documents of the season where those lack
    them; the season's games come from its schedule pages alone.  Written below
    ``out_dir``, each replacing its earlier version: ``box_documents``,
    ``game_stats``, ``recent_form`` and ``rejects`` (source, row, reason), the
    pages, documents and schedule rows that could not be read.
    """
    out_dir = out_dir or f"{store_dir(spark, 'crawled_season_form', folder)}/{season}_n{n}"
    pages, docs = PG.season_pages(_t(spark, folder, "web_pages"), season), _t(spark, folder, "box_documents")
    records = written(page_rows(PG.latest_pages(pages), every_page=True), "season_page_rows")
    rows, bad_pages = PG.box_rows_from(records, PG.latest_games(records))
    schedule = written(PG.schedule_rows_from(records), "season_schedule")
    stored = docs.where(season_from_folder(path_folder("path")) == season).select("path", "text", "stored_at")
    fetched = PG.page_box_documents(rows).join(stored.select("path"), "path", "left_anti")
    known = replace_table(stored.unionByName(fetched), f"{out_dir}/box_documents", None)
    parsed = written(BX.parse_box_documents(known), "season_documents")
    games = schedule.where("reason IS NULL").select(*schemas.GAME_COLUMNS)
    stats = replace_table(BX.attach_game_type(BX.box_totals_from_parsed(parsed), games), f"{out_dir}/game_stats")
    rejects = [
        bad_pages.select(F.col("url").alias("source"), F.lit(None).cast("int").alias("row"), "reason"),
        BX.box_rejects(parsed).select(F.col("path").alias("source"), F.lit(None).cast("int").alias("row"), "reason"),
        schedule.where("reason IS NOT NULL").select(F.col("url").alias("source"), F.col("r_ord").cast("int").alias("row"), "reason"),
    ]
    replace_table(reduce(DataFrame.unionByName, rejects), f"{out_dir}/rejects", None)
    return replace_table(FM.recent_form(stats, n), f"{out_dir}/recent_form").select(*FM.FORM_COLUMNS)


def import_crawl_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the crawl's extracts as headerless CSV, load them into typed tables, and report each school's share."""
    out_dir = out_dir or store_dir(spark, "import_crawl_csv", folder)
    crawled = {"games": schedule_games(spark, folder), "team_totals": page_team_totals(spark, folder),
               "player_averages": page_player_averages(spark, folder)}
    loads = {"games": load_games, "team_totals": load_team_totals, "player_averages": load_player_averages}
    tables = {}
    for name, rows in crawled.items():
        write_extract_csv(rows, f"{out_dir}/csv/{name}")
        loaded, _ = loads[name](spark, f"{out_dir}/csv/{name}")
        tables[name] = replace_table(loaded, f"{out_dir}/{name}")
    return ST.school_report(**tables)
