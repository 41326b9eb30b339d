-- uses: new_level_points
SELECT strand, entry_band, count(*) AS students, count(*) FILTER (passed) AS pretested,
       count(won) AS completers, coalesce(sum(won), 0)::BIGINT AS points,
       count(won) / count(*) AS completion_rate
FROM (SELECT stdnt_id, strand, coalesce(max(band) FILTER (seq = 1), -1) AS entry_band,
             bool_or(passed) AS passed
      FROM pretest_gate GROUP BY ALL)
LEFT JOIN (SELECT stdnt_id, strand, count(*) AS won FROM new_level_points GROUP BY ALL)
    USING (stdnt_id, strand)
GROUP BY strand, entry_band
