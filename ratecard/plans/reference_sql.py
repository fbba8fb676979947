"""Reference SQL for the jobs, written independently of the DataFrame plans.

Each constant states in plain SQL (DuckDB dialect, over views named after the
tables) what one job returns.  The test suite runs both and compares them.
Parameters take the same defaults as the jobs: the product with the smallest
id, the carrier with the most stored rates, the smallest valid deck (preferring
the requested mode), and 2024-01-01 00:00:00 as the reference moment.
"""

# Building blocks shared by several statements.
_RATE_LINES = """
rl AS (SELECT DISTINCT deck_id, line_no, action, prefix, price FROM rate_deck_lines),
rate_winners AS (
  SELECT deck_id, prefix, line_no, price FROM (
    SELECT deck_id, rtrim(prefix) AS prefix, line_no, price,
           row_number() OVER (PARTITION BY deck_id, rtrim(prefix) ORDER BY line_no DESC) AS n
    FROM rl WHERE action = 'A' AND prefix IS NOT NULL) w WHERE n = 1),
parsed AS (
  SELECT deck_id, prefix, price AS price_text,
         CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(price) AS DECIMAL(14,10)) END AS price
  FROM rate_winners),
dest_keys AS (SELECT rtrim(prefix) AS prefix, i_destination FROM destinations),
rate_decks AS (
  SELECT f.deck_id, f.full_load, f.received_at, c.i_vendor
  FROM deck_files f LEFT JOIN carriers c ON lower(rtrim(c.name)) = lower(rtrim(f.vendor))
  WHERE f.kind = 'rates'),
rate_checks AS (
  SELECT d.*, coalesce(s.short_lines, 0) AS short_lines, coalesce(b.bad_prices, 0) AS bad_prices,
         d.i_vendor IS NOT NULL AND coalesce(s.short_lines, 0) = 0 AND coalesce(b.bad_prices, 0) = 0 AS valid
  FROM rate_decks d
  LEFT JOIN (SELECT deck_id, count(*) AS short_lines FROM rl
             WHERE action = 'A' AND (prefix IS NULL OR price IS NULL) GROUP BY deck_id) s USING (deck_id)
  LEFT JOIN (SELECT p.deck_id, count(*) AS bad_prices FROM parsed p
             WHERE p.price IS NULL AND p.prefix IN (SELECT prefix FROM dest_keys) GROUP BY p.deck_id) b USING (deck_id)),
quoted AS (
  SELECT p.deck_id, p.prefix, k.i_destination, c.i_vendor, p.price AS new_price,
         r.price AS old_price, r.status AS old_status
  FROM parsed p JOIN rate_checks c ON c.deck_id = p.deck_id AND c.valid
  LEFT JOIN dest_keys k ON k.prefix = p.prefix
  LEFT JOIN vendor_rates r ON r.i_destination = k.i_destination AND r.i_vendor = c.i_vendor),
labelled AS (
  SELECT deck_id, prefix, i_destination,
         CASE WHEN i_destination IS NULL THEN 'unknown'
              WHEN old_status IS NULL THEN 'inserted'
              WHEN old_status = 'C' THEN 'reopened'
              WHEN old_price <> new_price THEN 'repriced'
              ELSE 'unchanged' END AS label,
         old_price, CASE WHEN i_destination IS NOT NULL THEN new_price END AS new_price
  FROM quoted),
open_rows AS (
  SELECT r.i_vendor, r.i_destination, k.prefix, r.price
  FROM vendor_rates r JOIN dest_keys k USING (i_destination) WHERE r.status = 'O')
"""

_DEST_LINES = """
dl AS (SELECT DISTINCT deck_id, line_no, action, prefix, group_name FROM destination_deck_lines),
dest_winners AS (
  SELECT deck_id, prefix, line_no, group_name FROM (
    SELECT deck_id, rtrim(prefix) AS prefix, line_no, group_name,
           row_number() OVER (PARTITION BY deck_id, rtrim(prefix) ORDER BY line_no DESC) AS n
    FROM dl WHERE action = 'A' AND prefix IS NOT NULL) w WHERE n = 1),
resolved AS (
  SELECT w.*, g.i_group FROM dest_winners w
  LEFT JOIN dest_groups g ON lower(rtrim(g.name)) = lower(rtrim(w.group_name))),
dest_checks AS (
  SELECT f.deck_id, f.received_at, coalesce(s.short_lines, 0) AS short_lines, coalesce(s.short_lines, 0) = 0 AS valid
  FROM deck_files f
  LEFT JOIN (SELECT deck_id, count(*) AS short_lines FROM dl
             WHERE action = 'A' AND (prefix IS NULL OR group_name IS NULL) GROUP BY deck_id) s USING (deck_id)
  WHERE f.kind = 'destinations'),
dest_labels AS (
  SELECT r.deck_id, r.prefix,
         CASE WHEN r.i_group IS NULL THEN 'unknown_group'
              WHEN d.i_group IS NULL THEN 'inserted'
              WHEN d.i_group <> r.i_group THEN 'regrouped'
              ELSE 'unchanged' END AS label,
         d.i_group AS old_group, r.i_group AS new_group
  FROM resolved r JOIN dest_checks c ON c.deck_id = r.deck_id AND c.valid
  LEFT JOIN destinations d ON rtrim(d.prefix) = r.prefix)
"""

_SHEETS = """
rules AS (
  SELECT f.i_product, p.name AS product, f.i_group, g.name AS group_name, f.i_vendor, f.charge_type,
         CASE WHEN regexp_full_match(trim(f.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(f.value) AS DECIMAL(14,10)) END AS v
  FROM product_defs f JOIN products p USING (i_product) JOIN dest_groups g USING (i_group)),
catalogue AS (
  SELECT r.i_product, r.product, r.i_group, d.prefix, r.group_name, v.price AS cost,
         CAST(CASE r.charge_type WHEN 1 THEN r.v WHEN 2 THEN v.price + r.v
                   WHEN 3 THEN v.price * (1 + r.v) WHEN 4 THEN 100 ELSE 0 END AS DECIMAL(30,20)) AS rate,
         v.last_updated
  FROM rules r JOIN destinations d ON d.i_group = r.i_group
  JOIN vendor_rates v ON v.i_destination = d.i_destination AND v.i_vendor = r.i_vendor AND v.status = 'O')
"""

_FIRST_PRODUCT = "(SELECT min(i_product) FROM products)"
_TOP_VENDOR = """(SELECT i_vendor FROM (SELECT r.i_vendor, count(*) AS n FROM vendor_rates r
   JOIN carriers c USING (i_vendor) GROUP BY r.i_vendor) ORDER BY n DESC, i_vendor LIMIT 1)"""

ACCEPTED_RATE_COMMANDS = """
SELECT DISTINCT deck_id, line_no, prefix, price FROM rate_deck_lines WHERE action = 'A'
"""

LAST_RATE_COMMAND_PER_PREFIX = "WITH" + _RATE_LINES + "SELECT deck_id, prefix, line_no, price FROM rate_winners"

PARSE_RATE_PRICES = "WITH" + _RATE_LINES + """
SELECT deck_id, prefix, price_text, price IS NOT NULL AS valid, price FROM parsed
"""

VALIDATE_RATE_DECKS = "WITH" + _RATE_LINES + """
SELECT deck_id, i_vendor, short_lines, bad_prices, valid FROM rate_checks
"""

UNKNOWN_RATE_PREFIXES = "WITH" + _RATE_LINES + """
SELECT deck_id, prefix, price FROM rate_winners WHERE prefix NOT IN (SELECT prefix FROM dest_keys)
"""

RESOLVE_PREFIXES = "WITH" + _RATE_LINES + """
SELECT w.deck_id, w.prefix, k.i_destination, w.price FROM rate_winners w JOIN dest_keys k USING (prefix)
"""

RATE_CHANGE_LABELS = "WITH" + _RATE_LINES + """
SELECT * FROM labelled
UNION ALL
SELECT c.deck_id, o.prefix, o.i_destination, 'closed', o.price, o.price
FROM rate_checks c JOIN open_rows o ON o.i_vendor = c.i_vendor
WHERE c.valid AND c.full_load
  AND NOT EXISTS (SELECT 1 FROM rate_winners w WHERE w.deck_id = c.deck_id AND w.prefix = o.prefix)
"""

RATE_LOAD_SUMMARY = "WITH" + _RATE_LINES + """,
counts AS (
  SELECT deck_id, count(*) FILTER (WHERE action = 'A') AS accepted,
         count(*) FILTER (WHERE action IS DISTINCT FROM 'A'
                          AND NOT (action IS NULL AND prefix IS NULL AND price IS NULL)) AS ignored
  FROM rl GROUP BY deck_id),
changes AS (
  SELECT deck_id, count(*) FILTER (WHERE label IN ('inserted', 'repriced', 'reopened')) AS changed
  FROM labelled GROUP BY deck_id),
closed AS (
  SELECT c.deck_id, count(*) AS discontinued
  FROM rate_checks c JOIN open_rows o ON o.i_vendor = c.i_vendor
  WHERE c.valid AND c.full_load
    AND NOT EXISTS (SELECT 1 FROM rate_winners w WHERE w.deck_id = c.deck_id AND w.prefix = o.prefix)
  GROUP BY c.deck_id)
SELECT c.deck_id, coalesce(n.accepted, 0) AS accepted, coalesce(n.ignored, 0) AS ignored, c.valid,
       CASE WHEN c.valid THEN coalesce(g.changed, 0) END AS changed,
       CASE WHEN c.valid THEN coalesce(x.discontinued, 0) END AS discontinued
FROM rate_checks c LEFT JOIN counts n USING (deck_id) LEFT JOIN changes g USING (deck_id)
LEFT JOIN closed x USING (deck_id)
"""

DECK_PRICE_MOVES = "WITH" + _RATE_LINES + """,
moves AS (
  SELECT deck_id, count(*) FILTER (WHERE new_price > old_price) AS raised,
         count(*) FILTER (WHERE new_price < old_price) AS lowered, sum(new_price - old_price) AS total_change
  FROM labelled WHERE label IN ('repriced', 'reopened') AND new_price <> old_price GROUP BY deck_id)
SELECT c.deck_id, coalesce(m.raised, 0) AS raised, coalesce(m.lowered, 0) AS lowered,
       CAST(coalesce(m.total_change, 0) AS DECIMAL(25,10)) AS total_change
FROM rate_checks c LEFT JOIN moves m USING (deck_id) WHERE c.valid
"""

MISSING_PREFIXES = "WITH" + _RATE_LINES + """
SELECT d.deck_id, o.prefix, o.price
FROM rate_decks d JOIN open_rows o ON o.i_vendor = d.i_vendor
WHERE d.full_load AND NOT EXISTS (SELECT 1 FROM rate_winners w WHERE w.deck_id = d.deck_id AND w.prefix = o.prefix)
"""

RATES_FOR_PREFIXES = "WITH" + _RATE_LINES + """
SELECT d.deck_id, o.i_destination, o.i_vendor
FROM rate_decks d JOIN open_rows o ON o.i_vendor = d.i_vendor
WHERE d.full_load AND NOT EXISTS (SELECT 1 FROM rate_winners w WHERE w.deck_id = d.deck_id AND w.prefix = o.prefix)
"""

LAST_DESTINATION_COMMAND_PER_PREFIX = "WITH" + _DEST_LINES + """
SELECT deck_id, prefix, line_no, group_name FROM dest_winners
"""

VALIDATE_DESTINATION_DECKS = "WITH" + _DEST_LINES + "SELECT deck_id, short_lines, valid FROM dest_checks"

RESOLVE_GROUPS = "WITH" + _DEST_LINES + "SELECT deck_id, prefix, i_group FROM resolved WHERE i_group IS NOT NULL"

UNKNOWN_GROUPS = "WITH" + _DEST_LINES + """
SELECT deck_id, prefix, line_no, group_name FROM resolved WHERE group_name IS NOT NULL AND i_group IS NULL
"""

DESTINATION_CHANGE_LABELS = "WITH" + _DEST_LINES + "SELECT * FROM dest_labels"

DESTINATION_LOAD_SUMMARY = "WITH" + _DEST_LINES + """,
counts AS (
  SELECT deck_id, count(*) FILTER (WHERE action = 'A') AS accepted,
         count(*) FILTER (WHERE action IS DISTINCT FROM 'A'
                          AND NOT (action IS NULL AND prefix IS NULL AND group_name IS NULL)) AS ignored
  FROM dl GROUP BY deck_id),
per AS (
  SELECT deck_id, count(*) FILTER (WHERE label = 'inserted') AS inserted,
         count(*) FILTER (WHERE label = 'regrouped') AS regrouped,
         count(*) FILTER (WHERE label = 'unknown_group') AS unknown_group
  FROM dest_labels GROUP BY deck_id)
SELECT c.deck_id, coalesce(n.accepted, 0) AS accepted, coalesce(n.ignored, 0) AS ignored, c.valid,
       CASE WHEN c.valid THEN coalesce(p.inserted, 0) END AS inserted,
       CASE WHEN c.valid THEN coalesce(p.regrouped, 0) END AS regrouped,
       CASE WHEN c.valid THEN coalesce(p.unknown_group, 0) END AS unknown_group,
       CASE WHEN c.valid THEN coalesce(p.inserted, 0) + 2 * coalesce(p.regrouped, 0) END AS affected
FROM dest_checks c LEFT JOIN counts n USING (deck_id) LEFT JOIN per p USING (deck_id)
"""

ASSIGN_DESTINATION_IDS = "WITH" + _DEST_LINES + """,
candidates AS (
  SELECT DISTINCT r.prefix FROM resolved r JOIN dest_checks c ON c.deck_id = r.deck_id AND c.valid
  WHERE r.i_group IS NOT NULL AND r.prefix NOT IN (SELECT rtrim(prefix) FROM destinations))
SELECT prefix, (SELECT max(i_destination) FROM destinations)
       + row_number() OVER (ORDER BY prefix COLLATE "C") AS i_destination
FROM candidates
"""

DECK_COMMAND_COUNTS = """
WITH lines AS (
  SELECT DISTINCT 'rates' AS kind, deck_id, line_no, action, prefix, price AS third FROM rate_deck_lines
  UNION ALL
  SELECT DISTINCT 'destinations', deck_id, line_no, action, prefix, group_name FROM destination_deck_lines),
counts AS (
  SELECT kind, deck_id,
         count(*) FILTER (WHERE action = 'A') AS accepted,
         count(*) FILTER (WHERE action IS DISTINCT FROM 'A'
                          AND NOT (action IS NULL AND prefix IS NULL AND third IS NULL)) AS ignored,
         count(*) FILTER (WHERE action IS NULL AND prefix IS NULL AND third IS NULL) AS blank
  FROM lines GROUP BY kind, deck_id)
SELECT f.deck_id, f.kind, coalesce(c.accepted, 0) AS accepted, coalesce(c.ignored, 0) AS ignored,
       coalesce(c.blank, 0) AS blank
FROM deck_files f LEFT JOIN counts c ON c.deck_id = f.deck_id AND c.kind = f.kind
"""

DECK_LINE_QUARANTINE = """
WITH lines AS (
  SELECT DISTINCT 'rates' AS kind, deck_id, line_no, action, prefix, price AS third FROM rate_deck_lines
  UNION ALL
  SELECT DISTINCT 'destinations', deck_id, line_no, action, prefix, group_name FROM destination_deck_lines),
last_cmd AS (
  SELECT kind, deck_id, rtrim(prefix) AS p, max(line_no) AS last_line
  FROM lines WHERE action = 'A' AND prefix IS NOT NULL GROUP BY kind, deck_id, rtrim(prefix))
SELECT l.kind, l.deck_id, l.line_no, l.action, l.prefix,
       CASE WHEN l.action IS NULL AND l.prefix IS NULL AND l.third IS NULL THEN 'blank'
            WHEN l.action = 'action' THEN 'header'
            WHEN l.action IS DISTINCT FROM 'A' THEN 'not_command'
            WHEN l.prefix IS NULL OR l.third IS NULL THEN 'short'
            ELSE 'superseded' END AS reason
FROM lines l LEFT JOIN last_cmd m ON m.kind = l.kind AND m.deck_id = l.deck_id AND m.p = rtrim(l.prefix)
WHERE NOT coalesce(l.action = 'A' AND l.prefix IS NOT NULL AND l.third IS NOT NULL AND l.line_no = m.last_line, false)
"""

GROUP_COSTS = """
SELECT r.i_vendor, d.i_group, d.prefix, g.name AS group_name, r.price AS cost, r.last_updated
FROM vendor_rates r JOIN destinations d USING (i_destination) JOIN dest_groups g USING (i_group)
WHERE r.status = 'O'
"""

RATE_SHEETS_CATALOGUE = "WITH" + _SHEETS + """
SELECT i_product, product, prefix, group_name, cost, rate, last_updated FROM catalogue
"""

RATE_SHEET = "WITH" + _SHEETS + f"""
SELECT prefix, group_name, cost, rate, last_updated FROM catalogue WHERE i_product = {_FIRST_PRODUCT}
"""

BELOW_COST_RATES = "WITH" + _SHEETS + """
SELECT i_product, prefix, group_name, cost, rate, CAST(rate - cost AS DECIMAL(31,20)) AS margin
FROM catalogue WHERE rate < cost
"""

SHEET_MARGINS = "WITH" + _SHEETS + """
SELECT i_product, i_group, count(*) AS prefixes, count(*) FILTER (WHERE rate < cost) AS below_cost,
       CAST(min(rate - cost) AS DECIMAL(31,20)) AS min_margin, CAST(max(rate - cost) AS DECIMAL(31,20)) AS max_margin
FROM catalogue GROUP BY i_product, i_group
"""

PRODUCT_COVERAGE = """
WITH ruled AS (SELECT f.i_product, f.i_group, f.i_vendor FROM product_defs f JOIN dest_groups g USING (i_group)),
prefixes AS (
  SELECT r.i_product, EXISTS (SELECT 1 FROM vendor_rates v WHERE v.i_destination = d.i_destination
                              AND v.i_vendor = r.i_vendor AND v.status = 'O') AS priced
  FROM ruled r JOIN destinations d ON d.i_group = r.i_group)
SELECT p.i_product, p.name,
       (SELECT count(DISTINCT i_group) FROM ruled r WHERE r.i_product = p.i_product) AS ruled_groups,
       (SELECT count(*) FROM dest_groups) - (SELECT count(DISTINCT i_group) FROM ruled r WHERE r.i_product = p.i_product) AS unruled_groups,
       (SELECT count(*) FROM prefixes x WHERE x.i_product = p.i_product AND x.priced) AS priced_prefixes,
       (SELECT count(*) FROM prefixes x WHERE x.i_product = p.i_product AND NOT x.priced) AS unpriced_prefixes
FROM products p
"""

RULE_SLOTS = """
SELECT p.i_product, p.name AS product, g.i_group, g.name AS group_name
FROM products p CROSS JOIN dest_groups g
WHERE NOT EXISTS (SELECT 1 FROM product_defs f WHERE f.i_product = p.i_product AND f.i_group = g.i_group)
"""

PRODUCT_RULES = f"SELECT * FROM product_defs WHERE i_product = {_FIRST_PRODUCT}"

FIND_PRODUCT = f"SELECT i_product, name FROM products WHERE i_product = {_FIRST_PRODUCT}"

FIND_VENDOR = f"SELECT i_vendor, name FROM carriers WHERE i_vendor = {_TOP_VENDOR}"

OPEN_RATES = f"SELECT * FROM vendor_rates WHERE status = 'O' AND i_vendor = {_TOP_VENDOR}"

CURRENT_VENDOR_RATES = f"""
SELECT d.prefix, r.price FROM vendor_rates r JOIN destinations d USING (i_destination)
WHERE r.status = 'O' AND r.i_vendor = {_TOP_VENDOR}
"""

CHARGE_TYPE_USAGE = """
SELECT f.charge_type, c.name, count(*) AS rules, count(DISTINCT f.i_product) AS products,
       CASE f.charge_type WHEN 1 THEN 'value' WHEN 2 THEN 'cost_plus_value' WHEN 3 THEN 'cost_plus_fraction'
            WHEN 4 THEN 'constant_100' ELSE 'zero' END AS effect
FROM product_defs f LEFT JOIN charge_types c ON c.i_charge_type = f.charge_type
GROUP BY f.charge_type, c.name
"""

RULE_VALUE_CHECK = """
SELECT f.i_product, f.i_group, f.charge_type, c.name AS charge_name, f.value,
       CASE WHEN f.charge_type IN (1, 2, 3) THEN
                 CASE WHEN regexp_full_match(trim(f.value), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                      THEN 'priced' ELSE 'unparsable' END
            WHEN f.charge_type = 4 THEN 'placeholder' ELSE 'zero' END AS outcome
FROM product_defs f LEFT JOIN charge_types c ON c.i_charge_type = f.charge_type
"""

GROUP_SIZES = """
SELECT g.i_group, g.name, count(d.i_destination) AS prefixes,
       count(d.i_destination) FILTER (WHERE EXISTS (SELECT 1 FROM vendor_rates r
             WHERE r.i_destination = d.i_destination AND r.status = 'O')) AS costed,
       count(d.i_destination) - count(d.i_destination) FILTER (WHERE EXISTS (SELECT 1 FROM vendor_rates r
             WHERE r.i_destination = d.i_destination AND r.status = 'O')) AS uncosted
FROM dest_groups g LEFT JOIN destinations d USING (i_group) GROUP BY g.i_group, g.name
"""

VENDOR_COVERAGE = """
WITH sizes AS (SELECT i_group, count(*) AS group_prefixes FROM destinations GROUP BY i_group)
SELECT r.i_vendor, d.i_group, count(*) FILTER (WHERE r.status = 'O') AS open_rates,
       count(*) FILTER (WHERE r.status = 'C') AS closed_rates, s.group_prefixes,
       CAST(count(*) FILTER (WHERE r.status = 'O') AS DOUBLE) / s.group_prefixes AS share_open
FROM vendor_rates r JOIN destinations d USING (i_destination) JOIN sizes s USING (i_group)
GROUP BY r.i_vendor, d.i_group, s.group_prefixes
"""

VENDOR_COST_COMPARISON = """
WITH o AS (SELECT * FROM vendor_rates WHERE status = 'O'),
agg AS (SELECT i_destination, count(*) AS carriers, min(price) AS min_cost, max(price) AS max_cost FROM o
        GROUP BY i_destination),
cheap AS (SELECT i_destination, min(i_vendor) AS v FROM o JOIN agg USING (i_destination)
          WHERE price = min_cost GROUP BY i_destination)
SELECT d.prefix, d.i_group, a.carriers, a.min_cost, a.max_cost, c2.name AS cheapest
FROM agg a JOIN destinations d USING (i_destination) JOIN cheap c USING (i_destination)
LEFT JOIN carriers c2 ON c2.i_vendor = c.v
"""

STALE_OPEN_RATES = """
SELECT r.i_vendor, c.name AS vendor, r.i_destination, d.prefix, r.price, r.last_updated,
       CAST(floor(date_diff('second', r.last_updated, TIMESTAMP '2024-01-01 00:00:00') / 86400) AS BIGINT) AS age_days
FROM vendor_rates r LEFT JOIN carriers c USING (i_vendor) LEFT JOIN destinations d USING (i_destination)
WHERE r.status = 'O' AND r.last_updated < TIMESTAMP '2024-01-01 00:00:00'
"""

DECK_ARRIVAL_LATENESS = """
WITH d AS (
  SELECT deck_id, kind, CASE WHEN kind = 'rates' THEN lower(rtrim(vendor)) ELSE 'numbering plan' END AS sender,
         issued_at, received_at FROM deck_files)
SELECT a.deck_id, a.kind, a.sender,
       CAST(floor(date_diff('second', a.issued_at, a.received_at) / 86400) AS BIGINT) AS lag_days,
       a.issued_at IS NOT NULL AND EXISTS (
         SELECT 1 FROM d b WHERE b.kind = a.kind AND b.sender IS NOT DISTINCT FROM a.sender
           AND (b.received_at < a.received_at OR (b.received_at = a.received_at AND b.deck_id < a.deck_id))
           AND b.issued_at > a.issued_at) AS out_of_order
FROM d a
"""

CARRIER_DECK_ACTIVITY = "WITH" + _RATE_LINES + """,
lines AS (SELECT deck_id, count(*) AS n FROM rl GROUP BY deck_id)
SELECT c.i_vendor, coalesce(v.name, lower(rtrim(f.vendor))) AS vendor, count(*) AS decks,
       count(*) FILTER (WHERE f.full_load) AS full_decks, count(*) FILTER (WHERE NOT c.valid) AS invalid,
       coalesce(sum(l.n), 0) AS lines, max(f.received_at) AS last_received
FROM rate_checks c JOIN deck_files f USING (deck_id) LEFT JOIN carriers v ON v.i_vendor = c.i_vendor
LEFT JOIN lines l ON l.deck_id = c.deck_id
GROUP BY c.i_vendor, coalesce(v.name, lower(rtrim(f.vendor)))
"""

DUPLICATE_DECK_FILES = """
WITH d AS (SELECT deck_id, kind, file_name, lower(rtrim(vendor)) AS vkey, received_at FROM deck_files),
pairs AS (
  SELECT a.deck_id, a.kind, (SELECT b.deck_id FROM d b WHERE b.kind = a.kind AND b.file_name = a.file_name
            AND b.vkey IS NOT DISTINCT FROM a.vkey ORDER BY b.received_at, b.deck_id LIMIT 1) AS first_deck_id
  FROM d a),
lines AS (
  SELECT DISTINCT 'rates' AS kind, deck_id, line_no, action, prefix, price AS third FROM rate_deck_lines
  UNION ALL
  SELECT DISTINCT 'destinations', deck_id, line_no, action, prefix, group_name FROM destination_deck_lines)
SELECT p.deck_id, p.first_deck_id,
       NOT EXISTS (
         (SELECT line_no, action, prefix, third FROM lines WHERE deck_id = p.deck_id AND kind = p.kind
          EXCEPT SELECT line_no, action, prefix, third FROM lines WHERE deck_id = p.first_deck_id AND kind = p.kind)
         UNION ALL
         (SELECT line_no, action, prefix, third FROM lines WHERE deck_id = p.first_deck_id AND kind = p.kind
          EXCEPT SELECT line_no, action, prefix, third FROM lines WHERE deck_id = p.deck_id AND kind = p.kind)
       ) AS same_lines
FROM pairs p WHERE p.deck_id <> p.first_deck_id
"""

REGISTRATION_REJECTS = """
WITH r AS (
  SELECT g.*, CASE WHEN length(g.name) > 30 THEN 'name_too_long'
                   WHEN g.description IS NULL OR length(g.description) > 128 THEN 'bad_description'
                   WHEN (g.kind = 'vendor' AND lower(rtrim(g.name)) IN (SELECT lower(rtrim(name)) FROM carriers))
                     OR (g.kind = 'product' AND lower(rtrim(g.name)) IN (SELECT lower(rtrim(name)) FROM products))
                   THEN 'duplicate_stored' END AS pre
  FROM registrations g),
n AS (
  SELECT *, row_number() OVER (PARTITION BY kind, lower(rtrim(name))
                               ORDER BY pre IS NOT NULL, submitted_at, reg_id) AS k FROM r)
SELECT reg_id, kind, name, coalesce(pre, 'duplicate_request') AS reason FROM n WHERE pre IS NOT NULL OR k > 1
"""

CONSTRAINT_VIOLATIONS = """
SELECT 'dest_groups' AS table_name, 'duplicate_key' AS rule, CAST(i_group AS VARCHAR) AS key_value, count(*) AS rows
FROM dest_groups GROUP BY i_group HAVING count(*) > 1
UNION ALL SELECT 'carriers', 'duplicate_key', CAST(i_vendor AS VARCHAR), count(*) FROM carriers GROUP BY i_vendor HAVING count(*) > 1
UNION ALL SELECT 'products', 'duplicate_key', CAST(i_product AS VARCHAR), count(*) FROM products GROUP BY i_product HAVING count(*) > 1
UNION ALL SELECT 'charge_types', 'duplicate_key', CAST(i_charge_type AS VARCHAR), count(*) FROM charge_types GROUP BY i_charge_type HAVING count(*) > 1
UNION ALL SELECT 'product_defs', 'duplicate_key', i_product || '|' || i_group, count(*) FROM product_defs GROUP BY i_product, i_group HAVING count(*) > 1
UNION ALL SELECT 'destinations', 'duplicate_key', CAST(i_destination AS VARCHAR), count(*) FROM destinations GROUP BY i_destination HAVING count(*) > 1
UNION ALL SELECT 'vendor_rates', 'duplicate_key', i_destination || '|' || i_vendor, count(*) FROM vendor_rates GROUP BY i_destination, i_vendor HAVING count(*) > 1
UNION ALL SELECT 'dest_groups', 'duplicate_name', lower(rtrim(name)), count(*) FROM dest_groups WHERE name IS NOT NULL GROUP BY lower(rtrim(name)) HAVING count(*) > 1
UNION ALL SELECT 'carriers', 'duplicate_name', lower(rtrim(name)), count(*) FROM carriers WHERE name IS NOT NULL GROUP BY lower(rtrim(name)) HAVING count(*) > 1
UNION ALL SELECT 'products', 'duplicate_name', lower(rtrim(name)), count(*) FROM products WHERE name IS NOT NULL GROUP BY lower(rtrim(name)) HAVING count(*) > 1
UNION ALL SELECT 'charge_types', 'duplicate_name', lower(rtrim(name)), count(*) FROM charge_types WHERE name IS NOT NULL GROUP BY lower(rtrim(name)) HAVING count(*) > 1
UNION ALL SELECT 'destinations', 'duplicate_name', lower(rtrim(prefix)), count(*) FROM destinations WHERE prefix IS NOT NULL GROUP BY lower(rtrim(prefix)) HAVING count(*) > 1
UNION ALL SELECT 'vendor_rates', 'bad_status', i_destination || '|' || i_vendor, count(*) FROM vendor_rates
  WHERE status IS NULL OR status NOT IN ('O', 'C') GROUP BY i_destination, i_vendor
"""

# Statements by job name; jobs without an entry are checked by other tests.
BY_JOB = {
    "rate_change_labels": RATE_CHANGE_LABELS,
    "rate_load_summary": RATE_LOAD_SUMMARY,
    "deck_price_moves": DECK_PRICE_MOVES,
    "missing_prefixes": MISSING_PREFIXES,
    "rates_for_prefixes": RATES_FOR_PREFIXES,
    "destination_change_labels": DESTINATION_CHANGE_LABELS,
    "destination_load_summary": DESTINATION_LOAD_SUMMARY,
    "assign_destination_ids": ASSIGN_DESTINATION_IDS,
    "group_costs": GROUP_COSTS,
    "rate_sheets_catalogue": RATE_SHEETS_CATALOGUE,
    "rate_sheet": RATE_SHEET,
    "write_rate_sheet_csv": RATE_SHEET,
    "below_cost_rates": BELOW_COST_RATES,
    "sheet_margins": SHEET_MARGINS,
    "product_coverage": PRODUCT_COVERAGE,
    "rule_slots": RULE_SLOTS,
    "product_rules": PRODUCT_RULES,
    "find_product": FIND_PRODUCT,
    "find_vendor": FIND_VENDOR,
    "open_rates": OPEN_RATES,
    "current_vendor_rates": CURRENT_VENDOR_RATES,
}

DAILY_DECK_INTAKE = """
WITH f AS (SELECT deck_id, kind, CAST(received_at AS DATE) AS day FROM deck_files),
l AS (
  SELECT 'rates' AS kind, deck_id, line_no, max(CASE WHEN action = 'A' THEN 1 ELSE 0 END) AS c
  FROM rate_deck_lines GROUP BY deck_id, line_no
  UNION ALL
  SELECT 'destinations', deck_id, line_no, max(CASE WHEN action = 'A' THEN 1 ELSE 0 END)
  FROM destination_deck_lines GROUP BY deck_id, line_no)
SELECT f.day, f.kind, count(DISTINCT f.deck_id) AS files, count(l.line_no) AS lines, coalesce(sum(l.c), 0) AS commands
FROM f LEFT JOIN l ON l.deck_id = f.deck_id AND l.kind = f.kind GROUP BY f.day, f.kind
"""


def _registered(kind: str, table: str, id_col: str) -> str:
    """The table after accepting the registrations of one kind."""
    return f"""
reg_{kind} AS (
  SELECT g.*, CASE WHEN length(g.name) > 30 THEN 'name_too_long'
                   WHEN g.description IS NULL OR length(g.description) > 128 THEN 'bad_description'
                   WHEN lower(rtrim(g.name)) IN (SELECT lower(rtrim(name)) FROM {table}) THEN 'duplicate_stored' END AS pre
  FROM registrations g WHERE g.kind = '{kind}'),
ranked_{kind} AS (
  SELECT *, row_number() OVER (PARTITION BY lower(rtrim(name)) ORDER BY pre IS NOT NULL, submitted_at, reg_id) AS k
  FROM reg_{kind}),
all_{kind} AS (
  SELECT {id_col}, name, description FROM {table}
  UNION ALL
  SELECT (SELECT max({id_col}) FROM {table}) + row_number() OVER (ORDER BY submitted_at, reg_id), name, description
  FROM ranked_{kind} WHERE pre IS NULL AND k = 1)
"""


REGISTER_VENDORS = "WITH" + _registered("vendor", "carriers", "i_vendor") + "SELECT * FROM all_vendor"
REGISTER_PRODUCTS = "WITH" + _registered("product", "products", "i_product") + "SELECT * FROM all_product"

_SPECS = (
    _registered("vendor", "carriers", "i_vendor")
    + ","
    + _registered("product", "products", "i_product")
    + """,
specs AS (
  SELECT s.spec_id, s.value, s.submitted_at, p.i_product, g.i_group, t.i_charge_type, v.i_vendor,
         p.i_product IS NOT NULL AND g.i_group IS NOT NULL AND t.i_charge_type IS NOT NULL AND v.i_vendor IS NOT NULL AS resolved
  FROM rule_specs s
  LEFT JOIN all_product p ON lower(rtrim(p.name)) = lower(rtrim(s.product))
  LEFT JOIN dest_groups g ON lower(rtrim(g.name)) = lower(rtrim(s.group_name))
  LEFT JOIN charge_types t ON lower(rtrim(t.name)) = lower(rtrim(s.charge_type_name))
  LEFT JOIN all_vendor v ON lower(rtrim(v.name)) = lower(rtrim(s.vendor))),
judged AS (
  SELECT *, CASE WHEN i_product IS NULL THEN 'unknown_product' WHEN i_group IS NULL THEN 'unknown_group'
                 WHEN i_charge_type IS NULL THEN 'unknown_charge_type' WHEN i_vendor IS NULL THEN 'unknown_vendor'
                 WHEN value IS NULL OR length(value) > 64 THEN 'bad_value'
                 WHEN EXISTS (SELECT 1 FROM product_defs f WHERE f.i_product = specs.i_product AND f.i_group = specs.i_group)
                 THEN 'duplicate_rule' END AS pre
  FROM specs),
decided AS (
  SELECT *, coalesce(pre, CASE WHEN row_number() OVER (PARTITION BY i_product, i_group
                                  ORDER BY pre IS NOT NULL, submitted_at, spec_id) > 1 THEN 'duplicate_rule' END) AS reason
  FROM judged)
"""
)

RESOLVE_RULES = "WITH" + _SPECS + "SELECT spec_id, i_product, i_group, i_charge_type, i_vendor, resolved FROM specs"
RULE_REJECTS = "WITH" + _SPECS + "SELECT spec_id, reason FROM decided WHERE reason IS NOT NULL"
DEFINE_PRODUCTS = "WITH" + _SPECS + """
SELECT i_product, i_group, value, charge_type, i_vendor FROM product_defs
UNION ALL
SELECT i_product, i_group, value, i_charge_type, i_vendor FROM decided WHERE reason IS NULL
"""

READ_TARIFF_TABLES = """
SELECT 'dest_groups' AS "table", count(*) AS rows FROM dest_groups
UNION ALL SELECT 'charge_types', count(*) FROM charge_types
UNION ALL SELECT 'carriers', count(*) FROM carriers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'product_defs', count(*) FROM product_defs
UNION ALL SELECT 'destinations', count(*) FROM destinations
UNION ALL SELECT 'vendor_rates', count(*) FROM vendor_rates
"""

EXPORT_RATE_SHEETS = "WITH" + _SHEETS + """
SELECT p.i_product, p.name AS product, count(c.prefix) AS rows
FROM products p LEFT JOIN catalogue c ON c.i_product = p.i_product GROUP BY p.i_product, p.name
"""

DECK_PRICE_OUTLIERS = "WITH" + _RATE_LINES + """,
cand AS (
  SELECT p.deck_id, p.prefix, k.i_destination, c.i_vendor, p.price
  FROM parsed p JOIN deck_files f ON f.deck_id = p.deck_id AND f.kind = 'rates'
  JOIN carriers c ON lower(rtrim(c.name)) = lower(rtrim(f.vendor))
  JOIN dest_keys k ON k.prefix = p.prefix WHERE p.price IS NOT NULL),
peer AS (
  SELECT c.deck_id, c.prefix, count(*) AS peers, median(CAST(r.price AS DOUBLE)) AS median
  FROM cand c JOIN vendor_rates r ON r.i_destination = c.i_destination AND r.i_vendor <> c.i_vendor AND r.status = 'O'
  GROUP BY c.deck_id, c.prefix)
SELECT c.deck_id, c.prefix, c.i_vendor, c.price, p.peers, p.median, CAST(c.price AS DOUBLE) / p.median AS ratio
FROM cand c JOIN peer p USING (deck_id, prefix)
WHERE p.peers >= 3 AND p.median > 0
  AND (CAST(c.price AS DOUBLE) > 5 * p.median OR CAST(c.price AS DOUBLE) < p.median / 5)
"""

FREQUENT_QUOTED_PREFIXES = """
WITH l AS (SELECT DISTINCT deck_id, line_no, prefix FROM rate_deck_lines WHERE action = 'A' AND prefix IS NOT NULL),
c AS (SELECT rtrim(prefix) AS prefix, count(*) AS est_count FROM l GROUP BY rtrim(prefix))
SELECT prefix, est_count FROM c WHERE est_count >= 0.0001 * (SELECT count(*) FROM l)
"""

CLOSE_VENDOR_RATES = "WITH" + _RATE_LINES + """,
d AS (SELECT * FROM rate_decks WHERE full_load AND i_vendor IS NOT NULL ORDER BY deck_id LIMIT 1),
cl AS (
  SELECT o.i_vendor, o.i_destination FROM open_rows o JOIN d ON o.i_vendor = d.i_vendor
  WHERE o.prefix NOT IN (SELECT w.prefix FROM rate_winners w WHERE w.deck_id = (SELECT deck_id FROM d)))
SELECT r.i_destination, r.i_vendor, r.price,
       CASE WHEN cl.i_vendor IS NOT NULL THEN 'C' ELSE r.status END AS status,
       CASE WHEN cl.i_vendor IS NOT NULL THEN (SELECT received_at FROM d) ELSE r.last_updated END AS last_updated
FROM vendor_rates r LEFT JOIN cl USING (i_vendor, i_destination)
"""

# Carriers by the rules' prefixes: each group and carrier in use against every carrier.
CHEAPER_RULE_CARRIERS = """
WITH offers AS (
  SELECT d.i_group, r.i_destination, r.i_vendor, r.price
  FROM vendor_rates r JOIN destinations d USING (i_destination) WHERE r.status = 'O'),
used AS (SELECT DISTINCT i_group, i_vendor FROM product_defs),
needed AS (
  SELECT o.i_group, o.i_vendor, count(*) AS prefixes, sum(o.price) AS cost
  FROM offers o JOIN used USING (i_group, i_vendor) GROUP BY o.i_group, o.i_vendor),
candidates AS (
  SELECT n.i_group, n.i_vendor, n.prefixes, n.cost, b.i_vendor AS best_vendor, sum(b.price) AS best_cost
  FROM needed n JOIN offers a USING (i_group, i_vendor) JOIN offers b ON b.i_destination = a.i_destination
  GROUP BY ALL HAVING count(*) = n.prefixes),
best AS (
  SELECT * FROM candidates QUALIFY row_number() OVER (
    PARTITION BY i_group, i_vendor ORDER BY best_cost, best_vendor <> i_vendor, best_vendor) = 1)
SELECT f.i_product, f.i_group, f.i_vendor, b.prefixes, b.cost, b.best_vendor, b.best_cost
FROM product_defs f JOIN best b USING (i_group, i_vendor)
"""

LEAST_COST_ROUTES = """
WITH quotes AS (
  SELECT rtrim(d.prefix) AS quoted_prefix, r.i_vendor, min(r.price) AS cost
  FROM vendor_rates r JOIN destinations d USING (i_destination) WHERE r.status = 'O' GROUP BY ALL),
served AS (
  SELECT d.i_destination, d.prefix, q.i_vendor, q.quoted_prefix, q.cost
  FROM destinations d JOIN quotes q ON starts_with(rtrim(d.prefix), q.quoted_prefix)
  QUALIFY row_number() OVER (PARTITION BY d.i_destination, q.i_vendor ORDER BY length(q.quoted_prefix) DESC) = 1)
SELECT i_destination, prefix, row_number() OVER (PARTITION BY i_destination ORDER BY cost, i_vendor) AS rank, i_vendor, quoted_prefix, cost
FROM served QUALIFY rank <= 3
"""

FULL_DECK_OMISSIONS = "WITH" + _RATE_LINES + """,
sent AS (SELECT i_vendor, deck_id FROM rate_decks WHERE full_load AND i_vendor IS NOT NULL)
SELECT r.i_destination, r.i_vendor, d.prefix,
       (SELECT count(*) FROM sent s WHERE s.i_vendor = r.i_vendor) AS full_decks,
       (SELECT count(*) FROM sent s WHERE s.i_vendor = r.i_vendor)
         - (SELECT count(*) FROM sent s JOIN rate_winners w USING (deck_id)
            WHERE s.i_vendor = r.i_vendor AND w.prefix = rtrim(d.prefix)) AS omitted
FROM vendor_rates r JOIN destinations d USING (i_destination) WHERE r.status = 'O'
"""

BY_JOB.update(
    {
        "cheaper_rule_carriers": CHEAPER_RULE_CARRIERS,
        "full_deck_omissions": FULL_DECK_OMISSIONS,
        "export_rate_sheets": EXPORT_RATE_SHEETS,
        "close_vendor_rates": CLOSE_VENDOR_RATES,
    }
)
