-- Radio keyword rules in SQL; word boundaries are non-word characters (letters, numbers, marks, _) or the ends.
WITH base AS (
  SELECT *, regexp_replace(coalesce(transcript, ''), '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g') AS t
  FROM radio_messages
), flagged AS (
  SELECT *,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(box|pit|pitting|pit[\s\p{Z}\x{85}\x{0B}]*stop|pit[\s\p{Z}\x{85}\x{0B}]*lane|pit[\s\p{Z}\x{85}\x{0B}]*wall|pit[\s\p{Z}\x{85}\x{0B}]*now|box[\s\p{Z}\x{85}\x{0B}]*box)($|[^\p{L}\p{N}\p{M}_])') AS pit,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(tyre|tire|soft|medium|hard|inter|wet|compound|graining|degradation|deg|blistering|wear)($|[^\p{L}\p{N}\p{M}_])') AS tire,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(yellow|safety[\s\p{Z}\x{85}\x{0B}]*car|vsc|virtual|red[\s\p{Z}\x{85}\x{0B}]*flag|caution|incident|crash|off|barrier|debris)($|[^\p{L}\p{N}\p{M}_])') AS safety,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(push|pushing|attack|lift|coast|lift[\s\p{Z}\x{85}\x{0B}]*and[\s\p{Z}\x{85}\x{0B}]*coast|delta|target|pace|manage|conserve|save)($|[^\p{L}\p{N}\p{M}_])') AS pace,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(damage|wing|floor|puncture|broken|loose|endplate)($|[^\p{L}\p{N}\p{M}_])') AS damage,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(engine|power[\s\p{Z}\x{85}\x{0B}]*unit|gearbox|brake|battery|ers|mgu|overheating|temperature|cooling|hydraulic|steering)($|[^\p{L}\p{N}\p{M}_])') AS mech,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(rain|wet|dry|drizzle|shower|spray|standing[\s\p{Z}\x{85}\x{0B}]*water)($|[^\p{L}\p{N}\p{M}_])') AS weather,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(overtake|pass|passing|move|sent[\s\p{Z}\x{85}\x{0B}]*it|inside|outside|late[\s\p{Z}\x{85}\x{0B}]*brake)($|[^\p{L}\p{N}\p{M}_])') AS overtake,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(defend|defending|cover|position|hold|protect)($|[^\p{L}\p{N}\p{M}_])') AS defend,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(drs|detection|activation)($|[^\p{L}\p{N}\p{M}_])') AS drs,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(traffic|blue[\s\p{Z}\x{85}\x{0B}]*flag|backmarker|lapped)($|[^\p{L}\p{N}\p{M}_])') AS traffic,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(gap|interval|behind|ahead|margin|undercut|overcut)($|[^\p{L}\p{N}\p{M}_])') AS gap,
         regexp_matches(lower(t), '(^|[^\p{L}\p{N}\p{M}_])(well[\s\p{Z}\x{85}\x{0B}]*done|great|nice|perfect|brilliant|fantastic|good[\s\p{Z}\x{85}\x{0B}]*job|p1|p2|p3|win|winner|podium|congratulations)($|[^\p{L}\p{N}\p{M}_])') AS positive
  FROM base WHERE length(t) > 0
), labelled AS (
  SELECT *,
         CASE WHEN pit THEN 'pit_call' WHEN damage THEN 'damage_issue' WHEN mech THEN 'mechanical_issue'
              WHEN safety THEN 'safety' WHEN weather THEN 'weather' WHEN tire THEN 'tire_strategy'
              WHEN pace THEN 'pace_management' WHEN overtake THEN 'overtaking' WHEN defend THEN 'defending'
              WHEN traffic THEN 'traffic' WHEN positive THEN 'celebration' ELSE 'information_only' END AS prim,
         len(regexp_extract_all(t, '[^\s\p{Z}\x{85}\x{0B}]+')) AS words,
         (tire::INT + pit::INT + safety::INT + pace::INT + damage::INT + mech::INT + weather::INT + overtake::INT
          + defend::INT + drs::INT + traffic::INT + gap::INT + positive::INT) AS hits,
         lower(t) AS low
  FROM flagged
), classified AS (
  SELECT *,
         list_filter([CASE WHEN tire THEN 'tire_strategy' END, CASE WHEN pit THEN 'pit_call' END,
                      CASE WHEN safety THEN 'safety' END, CASE WHEN pace THEN 'pace_management' END,
                      CASE WHEN damage THEN 'damage_issue' END, CASE WHEN mech THEN 'mechanical_issue' END,
                      CASE WHEN overtake THEN 'overtaking' END, CASE WHEN defend THEN 'defending' END,
                      CASE WHEN traffic THEN 'traffic' END, CASE WHEN positive THEN 'celebration' END],
                     lambda x: x IS NOT NULL AND x <> prim) AS secondary,
         CASE WHEN prim = 'pit_call' AND contains(low, 'box') THEN 'pit_now'
              WHEN prim = 'pit_call' THEN 'pit_soon'
              WHEN contains(low, 'stay out') THEN 'stay_out'
              WHEN contains(low, 'push') OR contains(low, 'attack') THEN 'push'
              WHEN contains(low, 'conserve') OR contains(low, 'save') OR contains(low, 'lift and coast') THEN 'conserve'
              WHEN tire AND (contains(low, 'manage') OR contains(low, 'look after')) THEN 'manage_tires'
              WHEN defend THEN 'defend' WHEN overtake THEN 'overtake'
              WHEN damage OR mech THEN 'report_issue'
              WHEN prim IN ('information_only', 'celebration', 'safety') THEN 'acknowledge_info'
              ELSE 'unknown' END AS action,
         CASE WHEN prim IN ('pit_call', 'damage_issue', 'safety') OR contains(low, 'now') THEN 'high'
              WHEN prim IN ('mechanical_issue', 'pace_management', 'tire_strategy', 'defending') THEN 'medium'
              ELSE 'low' END AS urgency,
         CASE WHEN words < 3 THEN 'low' WHEN words < 8 THEN 'medium' ELSE 'high' END AS quality,
         CASE WHEN damage THEN CASE WHEN contains(low, 'wing') THEN 'wing_damage'
                                    WHEN contains(low, 'floor') THEN 'floor_damage' ELSE 'unknown' END
              WHEN mech THEN CASE WHEN contains(low, 'engine') OR contains(low, 'power unit') THEN 'engine'
                                  WHEN contains(low, 'brake') THEN 'brakes' WHEN contains(low, 'gearbox') THEN 'gearbox'
                                  WHEN contains(low, 'battery') OR contains(low, 'ers') THEN 'battery'
                                  WHEN contains(low, 'overheat') OR contains(low, 'temperature') THEN 'overheating'
                                  WHEN contains(low, 'steering') THEN 'steering' ELSE 'unknown' END
              ELSE 'none' END AS issue_type,
         CASE WHEN damage THEN 'moderate' WHEN mech THEN 'minor' ELSE 'none' END AS severity,
         contains(low, 'fuel') OR contains(low, 'lift and coast') AS fuel_saving
  FROM labelled
), scored AS (
  SELECT *,
         CASE WHEN hits >= 2 AND quality = 'high' THEN 0.85 WHEN hits >= 1 AND quality <> 'low' THEN 0.7
              WHEN hits >= 1 THEN 0.5 ELSE 0.35 END AS conf,
         action NOT IN ('acknowledge_info', 'unknown') AS needs_action
  FROM classified
)
SELECT recording_url, t AS transcript_cleaned,
  CASE WHEN prim = 'pit_call' THEN 'Pit call communicated.'
       WHEN prim = 'celebration' THEN 'Positive message or celebration.'
       WHEN prim = 'information_only' AND len(secondary) = 0 THEN 'General information exchanged.'
       ELSE array_to_string(list_concat([array_to_string(list_transform(string_split(replace(prim, '_', ' '), ' '),
                                           lambda w: upper(w[1]) || w[2:]), ' ')],
                                        list_transform(secondary[1:2], lambda s: replace(s, '_', ' '))), '. ')
            || ' related communication.' END AS summary
FROM scored
