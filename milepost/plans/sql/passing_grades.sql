-- The grades that pass.
SELECT DISTINCT rtrim(code, ' ') AS grade
FROM code_values
WHERE rtrim(table_name, ' ') = 'GRADE'
  AND rtrim(cnxarraycolumn, ' ') = '8'
  AND rtrim(field_value, ' ') = 'Y'
