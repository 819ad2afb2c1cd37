-- Individuals, entities and all UN records per snapshot.
SELECT snapshot_day, count(*) FILTER (WHERE record_tag = 'INDIVIDUAL') AS individuals,
       count(*) FILTER (WHERE record_tag = 'ENTITY') AS entities, count(*) AS total
FROM un_subjects GROUP BY snapshot_day
