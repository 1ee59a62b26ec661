-- uses: readmission_threshold_sweep
WITH cells AS (
    SELECT *, coalesce((tp + tn) / nullif(tp + fp + tn + fn, 0), 0) AS accuracy
    FROM readmission_threshold_sweep
    WHERE threshold = 0.08
), classes(class_name, support, predicted_0, predicted_1, precision, recall, f1, accuracy) AS (
    SELECT 'Readmitted', fn + tp, fn, tp, precision, recall, f1, accuracy FROM cells
    UNION ALL
    SELECT
        'Not Readmitted', tn + fp, tn, fp, coalesce(tn / nullif(tn + fn, 0), 0), coalesce(tn / nullif(tn + fp, 0), 0),
        coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0), accuracy
    FROM cells
)
SELECT * FROM classes
UNION ALL
SELECT 'macro avg', sum(COLUMNS('support|predicted')), avg(COLUMNS('precision|recall|f1')), max(accuracy) FROM classes
UNION ALL
SELECT
    'weighted avg',
    sum(COLUMNS('support|predicted')),
    coalesce(sum(support * COLUMNS('precision|recall|f1')) / nullif(sum(support), 0), 0),
    max(accuracy)
FROM classes
