"""Schemas of the raw tables and of the warehouse tables, as Spark DDL strings.

Raw tables are always read with these schemas, never inferred, so a day partition folder read
by path keeps `data_dt` as text.
"""

from __future__ import annotations

from .functions.payload import PLAY_FIELDS

CLIENT_LOG = "archive_dt string, line string"

SONG_PLAYS = ", ".join(f"{c} string" for c in PLAY_FIELDS) + ", data_dt string"

# Raw catalog: 40 text columns.
SONG_SOURCE_COLUMNS = [
    "nbr", "name", "other_name", "source", "album", "prdct", "lang", "video_format", "dur",
    "singer_info", "post_time", "pinyin_fst", "pinyin", "sing_type", "ori_singer", "lyricist",
    "composer", "bpm_val", "star_level", "video_qlty", "video_mk", "video_ftur", "lyric_ftur",
    "img_qlty", "subtitles_type", "audio_fmt", "ori_sound_qlty", "ori_trk", "ori_trk_vol", "acc_ver",
    "acc_qlty", "acc_trk_vol", "acc_trk", "width", "height", "video_rsvl", "song_ver", "auth_co",
    "state", "prdct_type",
]
SONG_SOURCE = ", ".join(f"{c} string" for c in SONG_SOURCE_COLUMNS)

MAC_DEVICE = "mid bigint, hard_id string, song_whse_ver string, exec_ver string, ui_ver string, cur_login_tm string"
MAC_LOCATION = "mid bigint, prvc string, cty string, addr string, rev_tm string, sale_tm string, lon double, lat double"
MAC_ADMIN = (
    "mid bigint, mac_nm string, inv_rate double, age_rate double, com_rate double, par_rate double, "
    "prdct_type int, had_mpay_func int, is_actv int, actv_tm string, ground_nm string"
)
MAC_STORE = (
    "ground_nm string, store_nm string, sub_tag_nm string, sub_scene_catgy_nm string, brnd_nm string, "
    "sub_brnd_nm string, addr string, prvc_id bigint, cty_id bigint, area_id bigint, lon double, lat double"
)
MAC_STORE_MAP = "mid bigint, ground_nm string, bind_tm string"
GEO_PROVINCE = "prvc_id bigint, prvc string"
GEO_CITY = "cty_id bigint, prvc_id bigint, cty string"
GEO_AREA = "area_id bigint, cty_id bigint, area string"

# The machine tables as extracted on each of many days.
MAC_DEVICE_DAILY, MAC_LOCATION_DAILY, MAC_ADMIN_DAILY = (f"{columns}, data_dt string" for columns in (MAC_DEVICE, MAC_LOCATION, MAC_ADMIN))

RAW_TABLES = {
    "client_log": CLIENT_LOG,
    "song_plays": SONG_PLAYS,
    "song_source": SONG_SOURCE,
    "mac_device": MAC_DEVICE,
    "mac_location": MAC_LOCATION,
    "mac_admin": MAC_ADMIN,
    "mac_device_daily": MAC_DEVICE_DAILY,
    "mac_location_daily": MAC_LOCATION_DAILY,
    "mac_admin_daily": MAC_ADMIN_DAILY,
    "mac_store": MAC_STORE,
    "mac_store_map": MAC_STORE_MAP,
    "geo_province": GEO_PROVINCE,
    "geo_city": GEO_CITY,
    "geo_area": GEO_AREA,
}

# Song dimension: 43 columns in their stored order.
SONG_ATTRIBUTE_COLUMNS = [
    "nbr", "name", "source", "album", "prdct", "lang", "video_format", "dur",
    "singer1", "singer2", "singer1id", "singer2id", "mac_time",
]
SONGS_COLUMNS = SONG_ATTRIBUTE_COLUMNS + [
    "post_time", "pinyin_fst", "pinyin", "sing_type", "ori_singer", "lyricist", "composer", "bpm_val",
    "star_level", "video_qlty", "video_mk", "video_ftur", "lyric_ftur", "img_qlty", "subtitles_type",
    "audio_fmt", "ori_sound_qlty", "ori_trk", "ori_trk_vol", "acc_ver", "acc_qlty", "acc_trk_vol",
    "acc_trk", "width", "height", "video_rsvl", "song_ver", "auth_co", "state", "prdct_type",
]

# The 16 metrics of the features table, in stored order.
FEATURE_METRICS = [
    "sing_cnt", "supp_cnt", "usr_cnt", "ordr_cnt",
    "rct_7_sing_cnt", "rct_7_supp_cnt", "rct_7_top_sing_cnt", "rct_7_top_supp_cnt", "rct_7_usr_cnt", "rct_7_ordr_cnt",
    "rct_30_sing_cnt", "rct_30_supp_cnt", "rct_30_top_sing_cnt", "rct_30_top_supp_cnt", "rct_30_usr_cnt", "rct_30_ordr_cnt",
]
FEATURES_COLUMNS = SONG_ATTRIBUTE_COLUMNS + FEATURE_METRICS

RANKING_COLUMNS = ["period", "nbr", "name", "rsi", "rsi_rank"]

MACHINE_COLUMNS = [
    "mid", "mac_nm", "song_whse_ver", "exec_ver", "ui_ver", "hard_id", "sale_tm", "rev_tm", "oper_nm",
    "prvc", "cty", "area", "addr", "store_nm", "scence_catgy", "sub_scence_catgy", "scene", "sub_scene",
    "brnd", "sub_brnd", "prdct_nm", "prdct_typ", "bus_mode", "inv_rate", "age_rate", "com_rate",
    "par_rate", "is_actv", "actv_tm", "pay_sw", "prtn_nm", "cur_login_tm",
]
