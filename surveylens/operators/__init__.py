"""The analyses: each takes DataFrames and column names and returns a DataFrame.

- ``profile``: scales, shapes, missing values, quantiles, summaries, counts, histograms.
- ``association``: contingency, chi-square, correlation ratio, Pearson, Spearman, Kendall.
- ``separability``: per-pair target rates, density grids, box numbers, per-level summaries.
- ``clean``: projections, missing values, imputation, outliers, keyed sampling.
- ``features``: fitted preparation stages and simple encoders.
- ``rules``: transactions, frequent itemsets, association rules, ranking.
- ``bayes``: categorical Naive Bayes from grouped counts, accuracy, ROC AUC.
- ``models``: random forest, linear SVM, cross-validated selection.
- ``quality``: catalog conformance, quarantine, unseen values, drift.
"""
