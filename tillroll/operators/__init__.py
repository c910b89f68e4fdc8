"""Operators: DataFrame-to-DataFrame steps of the sales jobs.

records       length filter, quarantine and positional decode of sales lines
customers     typing, rejects and key audit of customer rows
enrich        the sale-to-customer join, orphans and per-customer facts
summaries     revenue per customer and per product
monthly       monthly totals, month-over-month change and swing alerts
ranks         values at given ranks, from counts per value
quartiles     exact and sketched quartiles, the upper fence and outliers
audits        one-pass job facts, load and delivery audits, the input gate
reports       load audit and reconciliation from the job facts
stores        revenue per store and business date, late postings
demographics  revenue by customer age band
forecast      learned monthly revenue forecast
anomaly       learned per-sale anomaly scores
consolidation every sale once, and the rows left out
restatement   monthly revenue at the close of the books and now
loyalty       customer scores and retention by cohort
baskets       products bought together
recommendations  learned product recommendations
assortment    products in classes by revenue
recovery      sales hidden in rejected lines
sharing       sales without anything that names a customer
people        customer ids that belong to one person
repurchase    learned chance that a customer buys again soon
links         groups of linked things
"""
