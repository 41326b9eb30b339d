-- uses: clean_classes clean_versions clean_catalog
WITH taught AS (
    SELECT crs_id, term, count(DISTINCT stdnt_id) AS students
    FROM clean_classes WHERE trnsctn_ty = 'A' GROUP BY ALL
), versioned AS (
    SELECT crs_id, term, count(*) AS versions, count(DISTINCT ics_num) AS ics_values,
           bool_or(ics_num = '13204') AS english
    FROM taught JOIN clean_versions USING (crs_id)
    WHERE eff_trm <= term AND (end_trm = '' OR end_trm >= term)
    GROUP BY ALL
), levelled AS (
    SELECT crs_id, term, count(DISTINCT level) AS levels
    FROM taught JOIN clean_catalog USING (crs_id)
    WHERE point_type = 'AF' AND eff_trm <= term AND (end_trm = '' OR end_trm >= term)
    GROUP BY ALL
), facts AS (
    SELECT crs_id, term, english, coalesce(versions, 0) AS versions,
           coalesce(ics_values, 0) AS ics_values, coalesce(levels, 0) AS levels, students
    FROM taught
    LEFT JOIN versioned USING (crs_id, term)
    LEFT JOIN levelled USING (crs_id, term)
)
SELECT crs_id, term,
       CASE WHEN versions = 0 THEN 'no_version'
            WHEN ics_values > 1 THEN 'ics_conflict'
            WHEN levels > 1 THEN 'level_conflict'
            WHEN english AND levels = 0 THEN 'no_level'
            WHEN versions > 1 THEN 'overlap' END AS problem,
       versions, ics_values, levels, students
FROM facts
WHERE problem IS NOT NULL
