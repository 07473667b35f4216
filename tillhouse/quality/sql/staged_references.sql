SELECT child.*, parent.cell IS NULL AS is_orphan
FROM staged_cells AS child
LEFT JOIN (SELECT DISTINCT stage, column_name, cell FROM staged_cells WHERE column_name = id_column) AS parent
    USING (stage, column_name, cell)
WHERE ends_with(column_name, '_id') AND column_name <> id_column
