"""Brute-force reference implementations of audits that are hard to express in SQL, each named after its query."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from operator import itemgetter
from statistics import median

import numpy as np

from tests.support.plain_tables import group_by, table


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for edge in edges:
        smaller, larger = sorted((component_by_node[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def is_within_edit_distance(source, target, edits):
    while source and source[:1] == target[:1]:
        source, target = source[1:], target[1:]
    if source == target or not edits or abs(len(source) - len(target)) > edits:
        return source == target
    return any(
        is_within_edit_distance(source[i:], target[j:], edits - 1)
        for i, j in ((1, 0), (0, 1), (1, 1))
    )


def repair_odometers(data_dir):
    for trips in group_by(
        table(data_dir, "trip_records"), "vehicle_id", "source_key"
    ).values():
        end = None
        for trip in sorted(trips, key=itemgetter("row_no", "trip_id")):
            distance = trip["distance_km"]
            match trip["start_odometer"], trip["end_odometer"]:
                case 0, 0:
                    start, end, repair = (
                        (None, None, "unknown")
                        if end is None
                        else (end, end + distance, "carried")
                    )
                case 0, end:
                    start, repair = end - distance, "distance"
                case start, 0:
                    end, repair = start + distance, "distance"
                case start, end:
                    repair = "none"
            yield dict(trip, start_odometer=start, end_odometer=end, repair=repair)


def odometer_chains(data_dir):
    trips = table(data_dir, "trip_records")
    trip_ids_by_endpoint = defaultdict(list)
    for trip in trips:
        for city_column, odometer_column in (
            ("origin_city", "start_odometer"),
            ("destination_city", "end_odometer"),
        ):
            if trip[odometer_column] > 0:
                trip_ids_by_endpoint[
                    trip["vehicle_id"], trip[city_column].lower(), trip[odometer_column]
                ].append(trip["trip_id"])
    edges = (
        pair for ids in trip_ids_by_endpoint.values() for pair in combinations(ids, 2)
    )
    chains = components((trip["trip_id"] for trip in trips), edges)
    return (
        dict(
            trip,
            chain_id=min(chains[trip["trip_id"]]),
            chain_trips=len(chains[trip["trip_id"]]),
        )
        for trip in trips
    )


def receipt_sharing_groups(data_dir):
    receipts = table(data_dir, "fuel_receipts")
    valid_receipts = (
        row
        for row in receipts
        if row["purchase_date"] is not None
        and min(row["quantity"], row["total_amount"]) > 0
    )
    purchases = group_by(
        valid_receipts,
        "purchase_date",
        "jurisdiction",
        "station_city",
        "quantity",
        "total_amount",
    ).values()
    sharing_vehicle_sets = [
        vehicles
        for rows in purchases
        if len(vehicles := {row["vehicle_id"] for row in rows}) > 1
    ]
    shared_counts = Counter(
        vehicle for vehicles in sharing_vehicle_sets for vehicle in vehicles
    )
    groups = components(
        shared_counts,
        (
            pair
            for vehicles in sharing_vehicle_sets
            for pair in combinations(vehicles, 2)
        ),
    )
    for vehicle, group in groups.items():
        yield {
            "vehicle_id": vehicle,
            "group_id": min(group),
            "group_size": len(group),
            "shared_purchases": shared_counts[vehicle],
        }


@cache
def _get_trip_endpoints(data_dir):
    return [
        [
            (trip[f"{prefix}_city"], trip[f"{prefix}_jurisdiction"])
            for prefix in ("origin", "destination")
        ]
        for trip in table(data_dir, "trip_records")
    ]


def _count_unknown_spellings(data_dir, normalize):
    spellings = (
        normalize(city)
        for endpoints in _get_trip_endpoints(data_dir)
        for city, jurisdiction in endpoints
        if jurisdiction == "Unknown"
    )
    return Counter(
        spelling for spelling in spellings if spelling not in ("", "unknown")
    )


def misspelt_place_matches(data_dir):
    towns = sorted(table(data_dir, "gazetteer"), key=itemgetter("match_rank"))
    for spelling, mentions in _count_unknown_spellings(data_dir, str.lower).items():
        best_match = {
            "city": None,
            "jurisdiction": None,
            "edit_distance": None,
            "candidates": 0,
        }
        for edits in (2, 1, 0):
            if candidates := [
                town
                for town in towns
                if is_within_edit_distance(spelling, town["city"].lower(), edits)
            ]:
                best_match = dict(
                    candidates[0], edit_distance=edits, candidates=len(candidates)
                )
        yield dict(best_match, spelling=spelling, mentions=mentions)


def unknown_place_clusters(data_dir):
    mentions = _count_unknown_spellings(
        data_dir, lambda city: city.partition(",")[0].strip(" ").lower()
    )
    clusters = components(
        mentions,
        (
            pair
            for pair in combinations(mentions, 2)
            if is_within_edit_distance(*pair, 1)
        ),
    )
    for spelling, cluster in clusters.items():
        yield {
            "spelling": spelling,
            "mentions": mentions[spelling],
            "cluster_name": max(sorted(cluster), key=mentions.get),
            "cluster_spellings": len(cluster),
            "cluster_mentions": sum(map(mentions.get, cluster)),
        }


def town_distance_table(data_dir):
    places = group_by(table(data_dir, "gazetteer"), "city", "jurisdiction")
    ranks = {
        place: min(row["match_rank"] for row in rows) for place, rows in places.items()
    }
    distances_by_pair = defaultdict(list)
    for trip, endpoints in zip(
        table(data_dir, "trip_records"), _get_trip_endpoints(data_dir)
    ):
        if (
            trip["distance_km"] > 0
            and len(
                known_towns := {ranks[place] for place in endpoints if place in ranks}
            )
            == 2
        ):
            distances_by_pair[min(known_towns), max(known_towns)].append(
                trip["distance_km"]
            )
    edge_weights = {
        pair: median(distances)
        for pair, distances in distances_by_pair.items()
        if len(distances) >= 3
    }

    index = {town: i for i, town in enumerate(sorted(ranks.values()))}
    shortest = np.full((len(index), len(index)), np.inf)
    for (src, dst), distance in edge_weights.items():
        shortest[index[src], index[dst]] = shortest[index[dst], index[src]] = distance
    for via in index.values():
        shortest = np.minimum(shortest, shortest[:, [via]] + shortest[[via], :])
    for src, dst in combinations(index, 2):
        if np.isfinite(distance := float(shortest[index[src], index[dst]])):
            yield {
                "from_town": src,
                "to_town": dst,
                "shortest_km": distance,
                "direct_km": edge_weights.get((src, dst)),
            }


def near_duplicate_logs(data_dir):
    logs = group_by(table(data_dir, "trip_records"), "source_key")
    trip_key = itemgetter("raw_date", "origin_city", "destination_city", "distance_km")
    trip_sets = {
        key: values
        for key, trips in sorted(logs.items())
        if len(values := set(map(trip_key, trips))) >= 5
    }
    for (key_a, trips_a), (key_b, trips_b) in combinations(trip_sets.items(), 2):
        if (
            not trips_a.isdisjoint(trips_b)
            and (similarity := len(trips_a & trips_b) / len(trips_a | trips_b)) >= 0.6
        ):
            vehicles = {
                min(trip["vehicle_id"] for trip in logs[key]) for key in (key_a, key_b)
            }
            yield dict(
                source_key_a=key_a,
                source_key_b=key_b,
                similarity=similarity,
                same_vehicle=len(vehicles) == 1,
            )
