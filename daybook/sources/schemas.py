"""Declared schemas of the landed feeds.

Reading with a declared schema keeps a scan from sampling files to infer types, pins the types
of columns that are all null on some days, and lets a job fail loudly when a feed changes shape.
"""

from __future__ import annotations

PLAYER_FEED = """
snapshot_date date, snapshot_ts timestamp, landed_at timestamp, id bigint, code bigint,
first_name string, second_name string, web_name string, team bigint, team_code bigint,
element_type bigint, status string, news string, news_added timestamp,
chance_of_playing_this_round bigint, chance_of_playing_next_round bigint, now_cost bigint,
cost_change_event bigint, cost_change_event_fall bigint, cost_change_start bigint,
selected_by_percent string, transfers_in bigint, transfers_out bigint,
transfers_in_event bigint, transfers_out_event bigint, total_points bigint, event_points bigint,
points_per_game string, form string, value_form string, value_season string, ep_this string,
ep_next string, minutes bigint, starts bigint, goals_scored bigint, assists bigint,
clean_sheets bigint, influence string, creativity string, threat string, ict_index string,
expected_goals string, expected_assists string, expected_goal_involvements string,
expected_goals_conceded string, expected_goals_per_90 string, expected_assists_per_90 string,
expected_goal_involvements_per_90 string, expected_goals_conceded_per_90 string,
saves_per_90 string, starts_per_90 string, clean_sheets_per_90 string,
defensive_contribution_per_90 string, penalties_order bigint,
corners_and_indirect_freekicks_order bigint, direct_freekicks_order bigint,
in_dreamteam boolean, removed boolean, squad_number bigint, photo string
"""

TEAM_FEED = """
snapshot_date date, snapshot_ts timestamp, seq bigint, id bigint, code bigint, name string,
short_name string, strength bigint, position bigint, played bigint, win bigint, draw bigint,
loss bigint, points bigint, form string, unavailable boolean, strength_overall_home bigint,
strength_overall_away bigint, strength_attack_home bigint, strength_attack_away bigint,
strength_defence_home bigint, strength_defence_away bigint, pulse_id bigint
"""

GAMEWEEK_FEED = """
snapshot_date date, snapshot_ts timestamp, seq bigint, id bigint, name string,
deadline_time timestamp, deadline_time_epoch bigint, deadline_time_game_offset bigint,
release_time timestamp, average_entry_score bigint, finished boolean, data_checked boolean,
highest_scoring_entry bigint, highest_score bigint, is_previous boolean, is_current boolean,
is_next boolean, cup_leagues_created boolean, h2h_ko_matches_created boolean,
chip_plays array<struct<chip_name:string,num_played:bigint>>, most_selected bigint,
most_transferred_in bigint, top_element bigint, top_element_info struct<id:bigint,points:bigint>,
transfers_made bigint, most_captained bigint, most_vice_captained bigint
"""

POSITION_TYPES = """
snapshot_date date, snapshot_ts timestamp, seq bigint, id bigint, plural_name string,
plural_name_short string, singular_name string, singular_name_short string,
squad_select bigint, squad_min_select bigint, squad_max_select bigint, squad_min_play bigint,
squad_max_play bigint, ui_shirt_specific boolean
"""

FIXTURE_FEED = """
snapshot_date date, snapshot_ts timestamp, id bigint, code bigint, event bigint,
kickoff_time timestamp, team_h bigint, team_a bigint, team_h_score bigint, team_a_score bigint,
started boolean, finished boolean, finished_provisional boolean, minutes bigint,
provisional_start_time boolean, team_h_difficulty bigint, team_a_difficulty bigint,
pulse_id bigint,
stats array<struct<identifier:string,a:array<struct<value:bigint,element:bigint>>,h:array<struct<value:bigint,element:bigint>>>>
"""

ENTRY_PAYLOADS = """
request_id bigint, snapshot_date date, snapshot_ts timestamp, fetched_at timestamp,
entry_id string, status bigint, body string
"""

MANAGER_HISTORY = """
snapshot_date date, snapshot_ts timestamp, entry_id string, event bigint, points bigint,
total_points bigint, rank bigint, rank_sort bigint, overall_rank bigint, percentile_rank bigint,
bank bigint, value bigint, event_transfers bigint, event_transfers_cost bigint,
points_on_bench bigint
"""

MANAGER_PICKS = """
snapshot_date date, snapshot_ts timestamp, entry_id string, event bigint, active_chip string,
entry_history struct<event:bigint,points:bigint,total_points:bigint,rank:bigint,bank:bigint,value:bigint,event_transfers:bigint,event_transfers_cost:bigint,points_on_bench:bigint>,
picks array<struct<element:bigint,position:bigint,multiplier:bigint,is_captain:boolean,is_vice_captain:boolean,element_type:bigint>>
"""

MANAGER_TRANSFERS = """
snapshot_date date, snapshot_ts timestamp, landed_at timestamp, entry_id string, event bigint,
element_in bigint, element_in_cost bigint, element_out bigint, element_out_cost bigint,
time string
"""

# A second log of transfers, with the squads they led to.
SQUAD_TRANSFERS = """
snapshot_date date, snapshot_ts timestamp, entry_id string, event bigint, element_in bigint,
element_in_cost bigint, element_out bigint, element_out_cost bigint, time string
"""

SQUAD_PICKS = """
snapshot_date date, snapshot_ts timestamp, entry_id string, event bigint, active_chip string,
picks array<struct<element:bigint,position:bigint,multiplier:bigint,is_captain:boolean,is_vice_captain:boolean,element_type:bigint>>
"""

# Whole answers of the game's main endpoint, as text.
BOOTSTRAP_PAYLOADS = """
request_id bigint, snapshot_date date, snapshot_ts timestamp, fetched_at timestamp, body string
"""

SQUAD_ROSTER = "web_name string, role string"

# The manager profile body, as the game sends it. Fields missing from a body parse as null.
ENTRY_BODY = """
id bigint, joined_time string, started_event bigint, favourite_team bigint,
player_first_name string, player_last_name string, player_region_id bigint,
player_region_name string, player_region_iso_code_short string,
summary_overall_points bigint, summary_overall_rank bigint, summary_event_points bigint,
current_event bigint,
leagues struct<classic:array<struct<entry_rank:bigint,id:bigint,name:string>>,h2h:array<string>,cup:struct<status:struct<qualification_state:string>>>,
name string, name_change_blocked boolean, last_deadline_bank bigint,
last_deadline_value bigint, last_deadline_total_transfers bigint
"""

LANDED = {
    "player_feed": PLAYER_FEED,
    "team_feed": TEAM_FEED,
    "gameweek_feed": GAMEWEEK_FEED,
    "position_types": POSITION_TYPES,
    "fixture_feed": FIXTURE_FEED,
    "entry_payloads": ENTRY_PAYLOADS,
    "manager_history": MANAGER_HISTORY,
    "manager_picks": MANAGER_PICKS,
    "manager_transfers": MANAGER_TRANSFERS,
    "squad_roster": SQUAD_ROSTER,
    "squad_transfers": SQUAD_TRANSFERS,
    "squad_picks": SQUAD_PICKS,
    "bootstrap_payloads": BOOTSTRAP_PAYLOADS,
}


def ddl(name: str) -> str:
    """The declared schema of a landed table as one DDL string."""
    return " ".join(LANDED[name].split())
